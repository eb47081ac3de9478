"""Feature-table storage jobs: create, upsert, append history, back up, publish views.

Every job writes under a fresh folder of the shared workspace and returns what
it stored, read back from the written files.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.config import ensure_checkpoint_dir, new_workspace
from airloom.operators.features import as_value_map
from airloom.plans.features import feature_frame
from airloom.schemas import FEATURE_COLUMNS, KEY_COLUMNS
from airloom.sinks import catalog, csvfiles, store
from airloom.sources import tables

log = logging.getLogger(__name__)


def _storage_type(t: T.DataType) -> str:
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    if isinstance(t, (T.FloatType, T.DoubleType)):
        return "double"
    if isinstance(t, T.BooleanType):
        return "boolean"
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return "string"


def widen_to_storage_types(df: DataFrame) -> DataFrame:
    """Cast every column to its storage type: bigint, double, boolean, timestamp or string."""
    return df.select(
        *[F.col(f.name).cast(_storage_type(f.dataType)).alias(f.name) for f in df.schema.fields]
    )


def storage_types(df: DataFrame) -> DataFrame:
    """(column_name, storage_type) of each column after widening."""
    widened = widen_to_storage_types(df)
    rows = [(f.name, _storage_type(f.dataType)) for f in widened.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, storage_type string")


def union_evolving(batches: list[DataFrame]) -> DataFrame:
    """Union feature batches by column name; columns a batch lacks are null. Table order and types."""
    merged = batches[0]
    for b in batches[1:]:
        merged = merged.unionByName(b, allowMissingColumns=True)
    for name in FEATURE_COLUMNS:
        if name not in merged.columns:
            merged = merged.withColumn(name, F.lit(None))
    return store.conform(merged)


def upsert_with_origin(stored: DataFrame, batch: DataFrame, workspace: str) -> DataFrame:
    """Store ``stored``, upsert ``batch`` and return the rows with their origin."""
    path = f"{workspace}/{store.FEATURE_DIR}"
    store.write_features(stored, path)
    store.upsert(batch, path, f"{workspace}/staging")
    spark = batch.sparkSession
    keys = store.dedup_batch(batch).select(*KEY_COLUMNS).withColumn("_from_batch", F.lit(True))
    table = store.read_features(spark, path).join(keys, KEY_COLUMNS, "left")
    origin = F.when(F.col("_from_batch"), F.lit("batch")).otherwise(F.lit("stored"))
    return as_value_map(table.withColumn("origin", origin), extra=["origin"])


def append_history_batches(batches: list[DataFrame], workspace: str) -> DataFrame:
    """Append batches in order to the history table; keys already stored are not added again."""
    path = f"{workspace}/history"
    for b in batches:
        store.append_new(b, path)
    return as_value_map(store.read_features(batches[0].sparkSession, path))


def feature_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Get or create the versioned feature table and return its column catalog."""
    if spark.catalog.tableExists(catalog.table_name()):
        return catalog.stored_descriptions(spark)
    ws = new_workspace(spark, "feature_table_create")
    cat = catalog.descriptions(tables.feature_docs(spark, tables_dir))
    location = f"{ws}/{store.FEATURE_DIR}"
    store.write_features(feature_frame(spark, tables_dir), location)
    catalog.create_table_if_absent(spark, cat, location)
    return cat


def feature_csv_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature rows as per-day CSV files and report each file."""
    ws = new_workspace(spark, "feature_csv_append")
    root = f"{ws}/features_csv"
    csvfiles.append_daily(feature_frame(spark, tables_dir), root, f"{ws}/staging")
    return csvfiles.daily_file_report(spark, root)


def store_with_backup(features: DataFrame, workspace: str, batch_id: str) -> DataFrame:
    """Back up the batch as CSV, then upsert it; a failed store is reported, not raised."""
    spark = features.sparkSession
    backup = f"{workspace}/backup/batch={batch_id}"
    csvfiles.write_backup(features, backup)
    try:
        store.upsert(features, f"{workspace}/{store.FEATURE_DIR}", f"{workspace}/staging")
        stored = True
    except Exception:
        log.exception("batch %s is backed up at %s but could not be stored", batch_id, backup)
        stored = False
    backed_up = spark.read.option("header", True).csv(backup).count()
    schema = "stored boolean, csv_backup string, written_at timestamp, feature_count bigint, backed_up_rows bigint"
    now = dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(stored, backup, now, len(FEATURE_COLUMNS), backed_up)], schema)


def feature_store_with_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    rows = feature_frame(spark, tables_dir).checkpoint()
    return store_with_backup(rows, new_workspace(spark, "feature_store_with_backup"), batch_name(rows))


def batch_name(features: DataFrame) -> str:
    """A name that follows from a batch's rows, so that a retry replaces its backup instead of adding one."""
    total = F.sum(F.xxhash64(*FEATURE_COLUMNS).cast("decimal(38,0)"))
    count, mark = features.agg(F.count(F.lit(1)), F.coalesce(total, F.lit(0))).first()
    return f"{count}-{int(mark) % (1 << 64):016x}"


def training_view(spark: SparkSession, tables_dir: str, drop_other_targets: bool = False) -> DataFrame:
    """Register the training view over the stored table at once and return its column roles."""
    ws = new_workspace(spark, "training_view")
    path = f"{ws}/{store.FEATURE_DIR}"
    store.write_features(feature_frame(spark, tables_dir), path)
    return catalog.create_training_view(store.read_features(spark, path), drop_other_targets)
