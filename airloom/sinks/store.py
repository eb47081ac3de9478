"""The stored feature table: Parquet partitioned by UTC date, with a declared schema.

Upserts rewrite only the date partitions a batch touches (dynamic partition
overwrite) after staging the merged rows, because a Spark job must not read and
overwrite the same files. Appends to the history table add only keys that are
not stored yet and never rewrite earlier files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.numeric import utc_date
from airloom.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, KEY_COLUMNS, PARTITION_COLUMN

FEATURE_DIR = "weather_aqi_features"

STORED_SCHEMA = T.StructType(list(FEATURE_SCHEMA.fields) + [T.StructField(PARTITION_COLUMN, T.DateType())])


def conform(df: DataFrame) -> DataFrame:
    """Select the 68 columns in table order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_SCHEMA.fields])


def _partitioned(df: DataFrame) -> DataFrame:
    return conform(df).withColumn(PARTITION_COLUMN, utc_date(F.col("timestamp")))


def write_features(rows: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``rows``."""
    _partitioned(rows).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its declared schema; empty when nothing is stored yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*FEATURE_COLUMNS)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling function has just made."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def dates_of(rows: DataFrame, part_col: str) -> list:
    """The distinct dates of a batch: a short list, at most one entry a day."""
    return [r[0] for r in rows.select(part_col).distinct().collect()]


def on_dates(part_col: str, dates: list) -> Column:
    """A filter that prunes a stored table to some date partitions."""
    listed = F.col(part_col).isin([d for d in dates if d is not None])
    return listed | F.col(part_col).isNull() if None in dates else listed


def replace_dates(staged: DataFrame, path: str, part_col: str, dates: list) -> None:
    """Make ``staged`` the whole content of the given date partitions; other partitions stay.

    Dynamic overwrite leaves a partition alone when no row is left for it, so those
    dates are overwritten with no rows.
    """
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path)
    for gone in set(dates) - set(dates_of(staged, part_col)) - {None}:
        staged.drop(part_col).limit(0).write.mode("overwrite").parquet(f"{path}/{part_col}={gone}")


def dedup_batch(batch: DataFrame) -> DataFrame:
    """One row per key in a batch: of different rows, the one with the greatest values in column order."""
    rest = [c for c in FEATURE_COLUMNS if c not in KEY_COLUMNS]
    best = F.max(F.struct(*rest)).alias("_row")
    return conform(conform(batch).groupBy(*KEY_COLUMNS).agg(best).select(*KEY_COLUMNS, "_row.*"))


def upsert(batch: DataFrame, path: str, staging_root: str, delete_keys: DataFrame | None = None) -> None:
    """Upsert ``batch`` into the table at ``path`` on (timestamp, city); the incoming row wins.

    Only the UTC dates present in the batch (or in ``delete_keys``, keys to remove)
    are read, merged and rewritten. Running the same upsert again leaves the table
    unchanged.
    """
    spark = batch.sparkSession
    stage = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex[:12]}"
    _partitioned(dedup_batch(batch)).write.partitionBy(PARTITION_COLUMN).parquet(f"{stage}/batch")
    staged_batch = spark.read.schema(STORED_SCHEMA).parquet(f"{stage}/batch")
    replaced = staged_batch.select(*KEY_COLUMNS, PARTITION_COLUMN)
    if delete_keys is not None:
        removed = delete_keys.select(*KEY_COLUMNS).withColumn(PARTITION_COLUMN, utc_date(F.col("timestamp")))
        replaced = replaced.unionByName(removed)
    dates, merged = dates_of(replaced, PARTITION_COLUMN), staged_batch
    if table_exists(spark, path):
        stored = spark.read.schema(STORED_SCHEMA).parquet(path).where(on_dates(PARTITION_COLUMN, dates))
        merged = stored.join(replaced.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti").unionByName(staged_batch)
    merged.write.partitionBy(PARTITION_COLUMN).parquet(f"{stage}/merged")
    replace_dates(spark.read.schema(STORED_SCHEMA).parquet(f"{stage}/merged"), path, PARTITION_COLUMN, dates)
    delete_folder(spark, stage)


def append_new(batch: DataFrame, path: str) -> DataFrame:
    """Append the batch rows whose key is not stored yet; earlier files are never touched.

    Returns the rows that were appended.
    """
    spark = batch.sparkSession
    fresh = dedup_batch(batch)
    if table_exists(spark, path):
        dates = dates_of(fresh.select(utc_date(F.col("timestamp")).alias(PARTITION_COLUMN)), PARTITION_COLUMN)
        stored = spark.read.schema(STORED_SCHEMA).parquet(path).where(on_dates(PARTITION_COLUMN, dates))
        stored_keys = stored.select(*KEY_COLUMNS)
        fresh = fresh.join(stored_keys, KEY_COLUMNS, "left_anti")
    out = _partitioned(fresh)
    out.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
    return out.select(*FEATURE_COLUMNS)
