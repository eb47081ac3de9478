"""Streaming validation: every landed delivery is judged alone as it arrives.

Rejected deliveries are appended to a quarantine table partitioned by UTC fetch
date. A batch appends only rows not already quarantined (anti-join on the whole
delivery, restricted to the dates it touches), so exact repeats and retried
batches add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.numeric import utc_date
from airloom.operators.landing import with_verdicts
from airloom.sinks.store import dates_of, on_dates, table_exists
from airloom.streaming.landing import DATE, landed_stream, run_available

QUARANTINE_COLUMNS = ["city", "fetched_at_utc", "provider", "ingested_at", "reason", "body"]
DELIVERY_KEY = ["city", "fetched_at_utc", "provider", "ingested_at", "body"]
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at_utc", T.TimestampType()),
        T.StructField("provider", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField(DATE, T.DateType()),
    ]
)


def rejected_deliveries(batch: DataFrame) -> DataFrame:
    distinct = batch.dropDuplicates(DELIVERY_KEY)
    verdicts = with_verdicts(distinct)
    return verdicts.filter(~F.col("accepted")).select(
        *QUARANTINE_COLUMNS, utc_date(F.col("fetched_at_utc")).alias(DATE)
    )


def quarantine_batch(batch: DataFrame, quarantine_path: str) -> None:
    spark = batch.sparkSession
    bad = rejected_deliveries(batch)
    if table_exists(spark, quarantine_path):
        stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
        stored = stored.where(on_dates(DATE, dates_of(bad, DATE)))
        bad = bad.join(stored.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
    bad.write.mode("append").partitionBy(DATE).parquet(quarantine_path)


def run_quarantine(spark: SparkSession, landing_dir: str, workspace: str, files_per_batch: int | None = None) -> str:
    """Quarantine every delivery landed so far; returns the quarantine table path."""
    path = f"{workspace}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine_batch(batch, path)

    run_available(landed_stream(spark, landing_dir, files_per_batch), handle, f"{workspace}/_checkpoints/quarantine")
    return path


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_COLUMNS)
