"""Streaming current conditions: the latest reading of every city, kept up to date.

Each batch folds its deliveries into the latest-delivery state, rebuilds the
snapshots of only the polls it touched, and merges them with the current table
(one row per city). A late, older reading never wins over a newer one; a newer
delivery for the same poll replaces that poll's reading. If a city's current
reading stops being valid, that city alone is rebuilt from the state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.pollution import aqi_category_ordinal
from airloom.operators.assemble import snapshot_summary, snapshots_from_verdicts
from airloom.operators.landing import with_verdicts
from airloom.sinks.state import read_state
from airloom.sinks.store import dates_of, delete_folder, on_dates
from airloom.streaming.landing import DATE, DELIVERY_SCHEMA, landed_stream, merge_deliveries, run_available

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("station", T.StringType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField("aqi_cat_ordinal", T.LongType()),
    ]
)


def current_rows(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    snaps = snapshot_summary(snapshots_from_verdicts(with_verdicts(deliveries.drop(DATE)), locations))
    return snaps.select(
        "city",
        F.col("fetched_at_utc").alias("timestamp"),
        "station",
        "aqi",
        aqi_category_ordinal(F.col("aqi")).alias("aqi_cat_ordinal"),
    )


def newest_per_city(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*[f.name for f in CURRENT_SCHEMA.fields]), F.col("timestamp"))
    return rows.groupBy("city").agg(best.alias("_r")).select("_r.*")


def update_current(batch: DataFrame, locations: DataFrame, workspace: str) -> None:
    spark = batch.sparkSession
    deliveries_path, current_path = f"{workspace}/deliveries", f"{workspace}/current"
    touched = merge_deliveries(batch, deliveries_path, f"{workspace}/staging")
    state = read_state(spark, deliveries_path, DELIVERY_SCHEMA)
    recent = state.where(on_dates(DATE, dates_of(touched, DATE)))
    fresh = current_rows(recent.join(touched, ["city", "fetched_at_utc", DATE], "left_semi"), locations)
    current = read_state(spark, current_path, CURRENT_SCHEMA)
    touched_keys = touched.select("city", F.col("fetched_at_utc").alias("timestamp"))
    lost = (
        current.join(touched_keys, ["city", "timestamp"], "left_semi")
        .join(fresh.select("city", "timestamp"), ["city", "timestamp"], "left_anti")
        .select("city")
    )
    rebuilt = current_rows(state.join(lost, "city", "left_semi"), locations)
    kept = current.join(lost, "city", "left_anti")
    merged = newest_per_city(kept.unionByName(fresh).unionByName(rebuilt))
    stage = f"{workspace}/staging/current-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").parquet(stage)
    spark.read.schema(CURRENT_SCHEMA).parquet(stage).write.mode("overwrite").parquet(current_path)
    delete_folder(spark, stage)


def run_current(
    spark: SparkSession, landing_dir: str, locations: DataFrame, workspace: str, files_per_batch: int | None = None
) -> str:
    """Bring the current-conditions table up to date with everything landed; returns its path."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_current(batch, locations, workspace)

    run_available(landed_stream(spark, landing_dir, files_per_batch), handle, f"{workspace}/_checkpoints/current")
    return f"{workspace}/current"


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(path)
