"""Snapshot documents: one JSON object per reading, filed in folders by UTC fetch date.

Writes replace only the dates they contain, so rerunning a landing job over the
same input leaves one document per poll. Reads use the declared snapshot schema;
lines that do not parse are reported with their file instead of becoming rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.numeric import utc_date, utc_wallclock
from airloom.schemas import DAY_SLICE_FIELDS, FORECAST_TYPE, HOURLY_FIELDS, IAQI_FIELDS

DATE_COLUMN = "fetch_date"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"

_D = T.DoubleType()
AIR_RECORD_TYPE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("aqi", _D),
        T.StructField("dominant_pollutant", T.StringType()),
        *[T.StructField(name, _D) for _, name in IAQI_FIELDS],
        T.StructField("forecast_pm25", FORECAST_TYPE),
        T.StructField("forecast_o3", FORECAST_TYPE),
        T.StructField("forecast_uvi", FORECAST_TYPE),
    ]
)
WEATHER_RECORD_TYPE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("current_temp_c", _D),
        T.StructField("current_wind_kmh", _D),
        T.StructField("current_wind_dir", _D),
        T.StructField("weathercode", T.LongType()),
        *[T.StructField(name, _D) for _, name in HOURLY_FIELDS],
        *[T.StructField(name, T.ArrayType(_D)) for _, name in DAY_SLICE_FIELDS],
        T.StructField("daily", T.StringType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("fetched_at_utc", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("hour_index", T.LongType()),
        T.StructField("aqicn", AIR_RECORD_TYPE),
        T.StructField("openmeteo", WEATHER_RECORD_TYPE),
    ]
)


def snapshot_tag(ts: Column) -> Column:
    """UTC fetch time as yyyyMMdd_HHmmss."""
    return F.date_format(utc_wallclock(ts), "yyyyMMdd_HHmmss")


def write(snapshots: DataFrame, root: str) -> DataFrame:
    """Write snapshot documents by UTC date; returns (city, fetched_at_utc, fetch_date, snapshot_tag) per document."""
    docs = snapshots.select(
        *[F.col(f.name) for f in SNAPSHOT_SCHEMA.fields],
        utc_date(F.col("fetched_at_utc")).alias(DATE_COLUMN),
    )
    (
        docs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", False)
        .partitionBy(DATE_COLUMN)
        .json(root)
    )
    return snapshots.select(
        "city",
        "fetched_at_utc",
        utc_date(F.col("fetched_at_utc")).alias(DATE_COLUMN),
        snapshot_tag(F.col("fetched_at_utc")).alias("snapshot_tag"),
    )


def _reader(spark: SparkSession):
    schema = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", False)
        .option("pathGlobFilter", "*.json")
    )


def scan(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(snapshots, unparseable): typed snapshot rows, and (file, record) of documents that failed to parse."""
    raw = _reader(spark).json(root).withColumn("_file", F.input_file_name())
    good = raw.filter(F.col(CORRUPT).isNull() & F.col("city").isNotNull() & F.col("fetched_at_utc").isNotNull())
    # The parsed key columns ride along: Spark refuses scans that read only the corrupt-record column.
    bad = raw.filter(F.col(CORRUPT).isNotNull()).select(
        F.col("_file").alias("file"), F.col(CORRUPT).alias("record"), "city", "fetched_at_utc"
    )
    return good.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]), bad
