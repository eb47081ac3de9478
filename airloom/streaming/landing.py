"""Streaming over landed provider responses.

New landed files are read as a stream with the declared landing schema; each
micro-batch is handled by ``foreachBatch`` with batch DataFrame operations, and
the stream's checkpoint records which files were handled, so a restart neither
skips nor repeats input. Sinks are made idempotent per batch so a retried batch
writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.numeric import utc_date
from airloom.operators.landing import LANDING_KEY
from airloom.schemas import LANDED_SCHEMA
from airloom.sinks.state import merge_partitions

DATE = "fetch_date"
DELIVERY_SCHEMA = T.StructType(LANDED_SCHEMA.fields + [T.StructField(DATE, T.DateType())])


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything landed so far, then stop; a later call resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Latest delivery per landing key: greatest ingested_at, then greatest body."""
    latest = F.max(F.struct("ingested_at", "body", DATE)).alias("_l")
    return rows.groupBy(*LANDING_KEY).agg(latest).select(
        *LANDING_KEY, "_l.body", "_l.ingested_at", F.col(f"_l.{DATE}").alias(DATE)
    )


def merge_deliveries(batch: DataFrame, path: str, staging: str) -> DataFrame:
    """Fold a batch into the latest-delivery state; returns the poll keys the batch touched."""
    rows = batch.withColumn(DATE, utc_date(F.col("fetched_at_utc")))
    merge_partitions(rows, path, DELIVERY_SCHEMA, DATE, latest_per_key, staging)
    return rows.select("city", "fetched_at_utc", DATE).distinct()
