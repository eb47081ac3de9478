"""Training data from the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir, history_chunk_seconds
from airloom.functions.numeric import utc_date
from airloom.operators.assemble import build_snapshots
from airloom.operators.features import as_value_map, readings, rows_with_history
from airloom.operators.hindsight import history_as_served, reading_versions
from airloom.sources import tables


def training_rows(landed: DataFrame, locations: DataFrame, chunk_seconds: int) -> DataFrame:
    """The 68 features of every reading as they stood when it was first usable, ``served_at`` and ``label_aqi_next_day``.

    What landed later has no influence on a row's features. The label is the mean index
    of the city's readings on the next UTC day, as they are known now.
    """
    ensure_checkpoint_dir(landed.sparkSession)
    polls = reading_versions(landed).checkpoint()
    histories = history_as_served(polls, chunk_seconds)

    served = polls.select("city", F.col("timestamp").alias("fetched_at_utc"), "served_at")
    then_known = landed.join(served, ["city", "fetched_at_utc"]).where(F.col("ingested_at") <= F.col("served_at"))
    as_served = readings(build_snapshots(then_known.select(*landed.columns), locations))

    now = polls.select("city", "timestamp", F.element_at("versions", -1).alias("last")).where("last.until is null")
    day = utc_date(F.col("timestamp"))
    next_days = now.groupBy("city", F.date_sub(day, 1).alias("day")).agg(F.avg("last.aqi").alias("label_aqi_next_day"))
    keyed = polls.select("city", "timestamp", "served_at", day.alias("day")).join(next_days, ["city", "day"], "left").drop("day")
    rows = as_served.join(histories, ["city", "timestamp"]).join(keyed, ["city", "timestamp"])
    return rows_with_history(rows, "served_at", "label_aqi_next_day")


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training data free of hindsight: features as first served, with the index observed the next day."""
    rows = training_rows(tables.landed(spark, tables_dir), tables.locations(spark, tables_dir), history_chunk_seconds(spark))
    return as_value_map(rows, ["served_at", "label_aqi_next_day"])
