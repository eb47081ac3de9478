"""History columns kept up to date batch by batch, reading only the days that a batch needs.

Readings are stored by UTC date, and so is an index with the number of readings of every
city and day. The index tells on which days the 48 readings after and before the batch's
own lie, however many gaps or late readings there are. Only those days are read, and
only the histories of the days from a new reading to the 48th after it are computed again.
Windows are split by time, so a busy city never goes to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.history import HISTORY_LENGTH
from airloom.functions.numeric import utc_date
from airloom.operators.sequence import with_previous
from airloom.sinks.state import merge_partitions, read_state
from airloom.sinks.store import dates_of, on_dates, replace_dates
from airloom.streaming.landing import DATE, run_available

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField(DATE, T.DateType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        *SERIES_SCHEMA.fields,
        T.StructField("aqi_history", T.ArrayType(T.DoubleType())),
        T.StructField("batch_id", T.LongType()),
    ]
)


DAYS_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("n", T.LongType()), T.StructField(DATE, T.DateType())]
)


def update_days(series: DataFrame, path: str, dates: list) -> None:
    """Count the readings of ``series`` on some dates again in the index of days at ``path``."""
    counted = series.where(on_dates(DATE, dates)).groupBy("city", DATE).agg(F.count("*").alias("n"))
    replace_dates(counted.select(*DAYS_SCHEMA.names).checkpoint(), path, DATE, dates)


def days_around(days: DataFrame, touched: DataFrame) -> DataFrame:
    """(city, date, redo): the days that hold the 48 readings before and after those of the ``touched`` (city, date) rows.

    ``redo`` is true for the touched days and those after them, whose histories the
    touched readings can change; the other days are context.
    """
    hits = touched.select("city", DATE).distinct().withColumn("hit", F.lit(True))
    mine = days.join(hits.select("city").distinct(), "city", "left_semi").join(hits, ["city", DATE], "full")
    by_day = Window.partitionBy("city").orderBy(DATE)
    until_now, from_now = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(0, Window.unboundedFollowing)
    counted = mine.select("city", DATE, "hit", F.coalesce("n", F.lit(0)).alias("n")).withColumn("upto", F.sum("n").over(until_now))
    since_hit = F.col("upto") - F.col("n") - F.last(F.when(F.col("hit"), F.col("upto")), ignorenulls=True).over(until_now)
    before_hit = F.first(F.when(F.col("hit"), F.col("upto") - F.col("n")), ignorenulls=True).over(from_now) - F.col("upto")
    marked = counted.select(
        "city",
        DATE,
        F.coalesce(since_hit < HISTORY_LENGTH, F.lit(False)).alias("redo"),
        F.coalesce(before_hit < HISTORY_LENGTH, F.lit(False)).alias("context"),
    )
    return marked.where("redo or context").drop("context")


def history_around(series: DataFrame, days: DataFrame, touched: DataFrame, chunk_seconds: int) -> DataFrame:
    """(city, timestamp, date, aqi, aqi_history) of the readings on all days whose histories the touched ones can change.

    ``series`` is stored by date, and only the dates that hold those readings or their history are read.
    """
    needed = days_around(days, touched).checkpoint()
    near = series.where(on_dates(DATE, dates_of(needed, DATE))).select("city", "timestamp", DATE, "aqi")
    rows = near.join(needed, ["city", DATE])
    found = with_previous(rows, "city", "timestamp", HISTORY_LENGTH, ["aqi"], "_prev", chunk_seconds)
    history = F.transform(F.filter("_prev", lambda e: e["aqi"].isNotNull()), lambda e: e["aqi"])
    return found.where("redo").select("city", "timestamp", DATE, "aqi", history.alias("aqi_history"))


def _newest(value: str):
    """Keep one row per reading: the one with the greatest ``value``."""

    def combine(rows: DataFrame) -> DataFrame:
        order = F.max_by(F.struct(*rows.columns), F.struct(value))
        return rows.groupBy("city", "timestamp").agg(order.alias("_r")).select("_r.*")

    return combine


def update_history(batch: DataFrame, batch_id: int, workspace: str, chunk_seconds: int) -> None:
    """Merge a batch of readings and the histories that it changes into the workspace's two tables."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    new = batch.select("city", "timestamp", "aqi", utc_date(F.col("timestamp")).alias(DATE))
    merge_partitions(new, f"{workspace}/series", SERIES_SCHEMA, DATE, _newest("aqi"), f"{workspace}/staging")
    series = read_state(spark, f"{workspace}/series", SERIES_SCHEMA)
    update_days(series, f"{workspace}/days", dates_of(new, DATE))
    days = read_state(spark, f"{workspace}/days", DAYS_SCHEMA)
    rows = history_around(series, days, new, chunk_seconds).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    merge_partitions(
        rows.checkpoint(), f"{workspace}/history", HISTORY_SCHEMA, DATE, _newest("batch_id"), f"{workspace}/staging"
    )


def run_history(spark: SparkSession, readings_dir: str, workspace: str, chunk_seconds: int) -> str:
    """Bring the history table up to date with all readings that have arrived; returns its path."""
    stream = spark.readStream.schema("city string, timestamp timestamp, aqi double").parquet(readings_dir)
    run_available(
        stream,
        lambda batch, batch_id: update_history(batch, batch_id, workspace, chunk_seconds),
        f"{workspace}/_checkpoints/history",
    )
    return f"{workspace}/history"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select("city", "timestamp", "aqi", "aqi_history")
