"""Feature rows as CSV text: daily files and per-batch backups.

All 68 columns are written in table order, null as an empty field and timestamps
as ISO text in UTC. A daily file has exactly one header line: appending to a day
rewrites that day's single file with the old and new lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.numeric import utc_date, utc_wallclock
from airloom.schemas import FEATURE_COLUMNS
from airloom.sinks.store import conform, dates_of, delete_folder, on_dates, table_exists

HEADER = ",".join(FEATURE_COLUMNS)
DATE_COLUMN = "file_date"
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEATURE_COLUMNS])


def iso_utc(ts: Column) -> Column:
    return F.concat(F.date_format(utc_wallclock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def as_text(features: DataFrame) -> DataFrame:
    """The 68 columns as CSV field text, plus the UTC date of the row."""
    rows = conform(features)
    cols = [iso_utc(F.col("timestamp")).alias("timestamp")] + [
        F.col(c).cast("string").alias(c) for c in FEATURE_COLUMNS[1:]
    ]
    return rows.select(*cols, utc_date(F.col("timestamp")).alias(DATE_COLUMN))


def _writer(df: DataFrame):
    return df.write.option("header", True).option("nullValue", "").option("emptyValue", "").option("quoteAll", False)


def write_backup(features: DataFrame, path: str) -> None:
    """Write one batch's backup; rewriting the same batch path replaces it, so a retry adds nothing."""
    _writer(as_text(features).drop(DATE_COLUMN)).mode("overwrite").csv(path)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .schema(T.StructType(TEXT_SCHEMA.fields + [T.StructField(DATE_COLUMN, T.DateType())]))
        .csv(root)
    )


def append_daily(features: DataFrame, root: str, staging_root: str) -> None:
    """Add rows to the per-day files under ``root``; each touched day ends with one file."""
    spark = features.sparkSession
    new = as_text(features)
    if table_exists(spark, root):
        old = read_daily(spark, root).where(on_dates(DATE_COLUMN, dates_of(new, DATE_COLUMN)))
        new = old.unionByName(new)
    stage = f"{staging_root.rstrip('/')}/daily-{uuid.uuid4().hex[:12]}"
    _writer(new.repartition(DATE_COLUMN)).mode("overwrite").partitionBy(DATE_COLUMN).csv(stage)
    staged = read_daily(spark, stage)
    _writer(staged.repartition(DATE_COLUMN)).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        DATE_COLUMN
    ).csv(root)
    delete_folder(spark, stage)


def daily_file_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per daily file: its date, data line count and header line."""
    lines = spark.read.text(root).withColumn("_file", F.input_file_name())
    per_file = lines.groupBy(DATE_COLUMN, "_file").agg(
        F.count(F.when(F.col("value") != F.lit(HEADER), F.lit(1))).alias("data_rows"),
        F.max(F.when(F.col("value") == F.lit(HEADER), F.col("value"))).alias("header"),
    )
    return per_file.select(F.col(DATE_COLUMN).cast("date").alias(DATE_COLUMN), "data_rows", "header")
