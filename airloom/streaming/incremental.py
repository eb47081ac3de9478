"""Scheduled incremental refresh of the feature table from newly landed rows.

Each micro-batch runs four stages and appends one audit entry per stage:

1. land: fold the batch into the latest-delivery state;
2. compute: rebuild the snapshots of the touched polls, update the readings
   state, and recompute the feature rows of the touched days and of the days
   that hold the 48 readings after them, reading no other days than these and
   those with the 48 readings before;
3. backup: write those rows as CSV under a folder named by the batch id;
4. store: upsert them into the feature table and drop polls that stopped
   having a snapshot.

A failed stage is logged and raised, so the stream stops before later stages
and its checkpoint does not advance; the retried batch redoes every stage,
each of which is idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.config import ensure_checkpoint_dir
from airloom.functions.numeric import utc_date
from airloom.operators.assemble import snapshots_from_verdicts
from airloom.operators.features import readings as as_readings
from airloom.operators.features import rows_with_history
from airloom.operators.landing import with_verdicts
from airloom.sinks import csvfiles, store
from airloom.sinks.snapshots import SNAPSHOT_SCHEMA
from airloom.sinks.state import read_state
from airloom.sinks.store import dates_of, delete_folder, on_dates, replace_dates
from airloom.streaming.history import DAYS_SCHEMA, history_around, update_days
from airloom.streaming.landing import DATE, DELIVERY_SCHEMA, landed_stream, merge_deliveries, run_available

READINGS_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField(DATE, T.DateType())])
AUDIT_SCHEMA = "timestamp timestamp, stage string, status string, detail string"


class StageFailed(RuntimeError):
    pass


def _audit(spark: SparkSession, path: str, stage: str, status: str, detail: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(now, stage, status, detail)], AUDIT_SCHEMA).write.mode("append").parquet(path)


def update_readings(spark: SparkSession, touched: DataFrame, locations: DataFrame, workspace: str) -> DataFrame:
    """Rebuild touched polls in the readings state; returns the poll keys that no longer have a snapshot."""
    dates = dates_of(touched, DATE)
    deliveries = read_state(spark, f"{workspace}/deliveries", DELIVERY_SCHEMA).where(on_dates(DATE, dates))
    mine = deliveries.join(touched, ["city", "fetched_at_utc", DATE], "left_semi").drop(DATE)
    fresh = snapshots_from_verdicts(with_verdicts(mine), locations)
    fresh = fresh.withColumn(DATE, utc_date(F.col("fetched_at_utc"))).select(*[f.name for f in READINGS_SCHEMA.fields])
    path = f"{workspace}/readings"
    old = read_state(spark, path, READINGS_SCHEMA).where(on_dates(DATE, dates))
    kept = old.join(touched, ["city", "fetched_at_utc", DATE], "left_anti")
    stage = f"{workspace}/staging/readings-{uuid.uuid4().hex[:12]}"
    kept.unionByName(fresh).write.mode("overwrite").partitionBy(DATE).parquet(stage)
    staged = spark.read.schema(READINGS_SCHEMA).parquet(stage)
    replace_dates(staged, path, DATE, dates)
    left = staged.select("city", "fetched_at_utc")
    gone = touched.join(left, ["city", "fetched_at_utc"], "left_anti").select(
        F.col("fetched_at_utc").alias("timestamp"), "city"
    ).checkpoint()
    delete_folder(spark, stage)
    return gone


def affected_rows(spark: SparkSession, touched: DataFrame, workspace: str, chunk_seconds: int) -> DataFrame:
    """Feature rows of every reading whose columns the touched polls can change."""
    readings = read_state(spark, f"{workspace}/readings", READINGS_SCHEMA)
    series = readings.select("city", F.col("fetched_at_utc").alias("timestamp"), DATE, F.col("aqicn.aqi").alias("aqi"))
    update_days(series, f"{workspace}/days", dates_of(touched, DATE))
    days = read_state(spark, f"{workspace}/days", DAYS_SCHEMA)
    hist = history_around(series, days, touched, chunk_seconds).drop("aqi").checkpoint()
    full = as_readings(readings.where(on_dates(DATE, dates_of(hist, DATE))).drop(DATE))
    return rows_with_history(full.join(hist.drop(DATE), ["city", "timestamp"], "inner"))


def refresh_batch(
    batch: DataFrame, batch_id: int, locations: DataFrame, workspace: str, chunk_seconds: int
) -> None:
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    audit = f"{workspace}/audit"
    table = f"{workspace}/{store.FEATURE_DIR}"
    stage_name = "land"
    try:
        touched = merge_deliveries(batch, f"{workspace}/deliveries", f"{workspace}/staging")
        touched = touched.checkpoint()
        _audit(spark, audit, "land", "success", f"batch {batch_id}")
        stage_name = "compute"
        gone = update_readings(spark, touched, locations, workspace)
        rows = affected_rows(spark, touched, workspace, chunk_seconds).checkpoint()
        _audit(spark, audit, "compute", "success", f"batch {batch_id}")
        stage_name = "backup"
        csvfiles.write_backup(rows, f"{workspace}/backup/batch={batch_id}")
        _audit(spark, audit, "backup", "success", f"{workspace}/backup/batch={batch_id}")
        stage_name = "store"
        store.upsert(rows, table, f"{workspace}/staging", delete_keys=gone)
        _audit(spark, audit, "store", "success", f"batch {batch_id}")
    except Exception as exc:
        _audit(spark, audit, stage_name, "error", f"batch {batch_id}: {exc}")
        raise StageFailed(f"stage {stage_name} failed in batch {batch_id}") from exc


def run_refresh(
    spark: SparkSession,
    landing_dir: str,
    locations: DataFrame,
    workspace: str,
    chunk_seconds: int,
    files_per_batch: int | None = None,
) -> str:
    """Process every landed file not handled yet; returns the feature table path."""
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, batch_id, locations, workspace, chunk_seconds)

    run_available(landed_stream(spark, landing_dir, files_per_batch), handle, f"{workspace}/_checkpoints/refresh")
    return f"{workspace}/{store.FEATURE_DIR}"
