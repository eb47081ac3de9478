"""Jobs over the old single-site job's leftovers: CSV backup lines and its run log."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.config import new_workspace
from airloom.operators import legacy
from airloom.operators.features import as_value_map
from airloom.schemas import FEATURE_COLUMNS, NUMERIC_FEATURES
from airloom.sinks import catalog, csvfiles, store
from airloom.sources import tables

log = logging.getLogger(__name__)

AUDIT_RETENTION = 200
STORE_BACKEND = "parquet feature table"


def feature_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backup lines read by their own file's header; ragged lines are quarantined."""
    rows, ragged = legacy.parse(tables.backup_lines(spark, tables_dir))
    ws = new_workspace(spark, "feature_csv_scan")
    ragged.write.mode("overwrite").parquet(f"{ws}/ragged_lines")
    return rows.drop("values")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = legacy.parse(tables.backup_lines(spark, tables_dir))
    return legacy.coerce(rows)


def _typed_value_map(typed: DataFrame, keys: list[str]) -> DataFrame:
    values = F.map_from_arrays(
        F.array(*[F.lit(n) for n in NUMERIC_FEATURES]),
        F.array(*[F.col(n).cast("double") for n in NUMERIC_FEATURES]),
    )
    return typed.select(*keys, "timestamp", "city", "dominant_poll", "aqi_cat_label", values.alias("values"))


def feature_coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed_value_map(_typed(spark, tables_dir), ["file_name", "line_no"])


def backup_csv_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed backup rows, one per key (latest file and line wins), upserted into the feature table."""
    rows, ragged = legacy.parse(tables.backup_lines(spark, tables_dir))
    typed = legacy.coerce(rows)
    ws = new_workspace(spark, "backup_csv_migration")
    ragged.write.mode("overwrite").parquet(f"{ws}/quarantine/ragged_lines")
    typed.filter(F.col("timestamp").isNull() | F.col("city").isNull()).write.mode("overwrite").parquet(
        f"{ws}/quarantine/rows_without_key"
    )
    migrated = legacy.latest_per_key(typed).select(*FEATURE_COLUMNS)
    store.upsert(migrated, f"{ws}/{store.FEATURE_DIR}", f"{ws}/staging")
    table = store.read_features(spark, f"{ws}/{store.FEATURE_DIR}")
    log.info("migrated %d backup rows to %s", table.count(), ws)
    return as_value_map(table)


def latest_backup_rows(lines: DataFrame) -> DataFrame:
    """Per host: the last data row of its greatest file, with that file's header width."""
    lines = legacy.distinct_lines(lines)
    host = F.substring_index(F.col("file_name"), "/", 1)
    last_file = lines.groupBy(host.alias("host")).agg(F.max("file_name").alias("file_name"))
    rows, _ = legacy.parse(lines)
    typed = legacy.coerce(rows)
    in_last = typed.join(last_file, "file_name")
    w = Window.partitionBy("host").orderBy(F.col("line_no").desc())
    last_row = in_last.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    widths = legacy.headers(lines).select("file_name", F.col("_width").cast("long").alias("feature_count"))
    published = last_row.filter(F.col("timestamp").isNotNull() & F.col("city").isNotNull())
    return published.join(widths, "file_name", "left")


def backup_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each host's latest backed-up row: backup first, then upsert, view, status."""
    ws = new_workspace(spark, "backup_publish")
    latest = latest_backup_rows(tables.backup_lines(spark, tables_dir))
    rows = latest.select(*FEATURE_COLUMNS)
    csvfiles.write_backup(rows, f"{ws}/backup/publish")
    path = f"{ws}/{store.FEATURE_DIR}"
    store.upsert(rows, path, f"{ws}/staging")
    catalog.create_training_view(store.read_features(spark, path), replace=False)
    status = feature_store_status(spark, tables_dir)
    status.write.parquet(f"{ws}/status")
    log.info("feature store status: %s", status.first().asDict())
    return latest.select("host", "file_name", "line_no", "timestamp", "city", "feature_count")


def feature_store_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backup file count, readable data rows, last file, backend and catalogued column count.

    A file with any line wider than its header counts as unreadable and adds no rows.
    """
    lines = legacy.distinct_lines(tables.backup_lines(spark, tables_dir))
    widths = lines.withColumn("_n", F.size(legacy.csv_fields(F.col("line"))))
    per_file = widths.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("_n"))).alias("_header"),
        F.max(F.when(F.col("line_no") > 1, F.col("_n"))).alias("_widest"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") != F.lit("")), F.lit(1))).alias("_rows"),
    )
    readable = F.col("_widest").isNull() | F.col("_header").isNull() | (F.col("_widest") <= F.col("_header"))
    return per_file.agg(
        F.lit(STORE_BACKEND).alias("backend"),
        F.count(F.lit(1)).alias("backup_files"),
        F.coalesce(F.sum(F.when(readable, F.col("_rows")).otherwise(F.lit(0))), F.lit(0)).cast("long").alias("total_rows"),
        F.lit(len(FEATURE_COLUMNS)).cast("long").alias("feature_count"),
        F.coalesce(F.max("file_name"), F.lit("none")).alias("last_backup"),
    )


def keep_latest_entries(entries: DataFrame, n: int = AUDIT_RETENTION) -> DataFrame:
    """The ``n`` newest audit entries; ties broken by stage, status and detail (nulls last)."""
    order = [
        F.col("logged_at").desc(),
        F.col("stage").asc(),
        F.col("status").asc(),
        F.col("detail").asc_nulls_last(),
    ]
    return entries.orderBy(*order).limit(n)


def run_audit_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the run log to the audit table and keep its 200 newest entries."""
    ws = new_workspace(spark, "run_audit_tail")
    audit = f"{ws}/audit"
    return append_audit(tables.run_history(spark, tables_dir), audit)


def append_audit(entries: DataFrame, audit: str) -> DataFrame:
    """Append entries to the audit table at ``audit``, which then holds its newest 200 alone; returns it."""
    spark = entries.sparkSession
    if store.table_exists(spark, audit):
        entries = spark.read.schema(entries.schema).parquet(audit).unionByName(entries)
    staged = f"{audit}-{uuid.uuid4().hex[:12]}"
    keep_latest_entries(entries).write.parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(audit)
    store.delete_folder(spark, staged)
    return spark.read.parquet(audit)


def run_stage_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = tables.run_history(spark, tables_dir).distinct()
    is_error = F.col("status") == F.lit("error")
    return log.groupBy("stage").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(is_error, F.lit(1))).alias("errors"),
        F.max(F.when(F.col("status") == F.lit("success"), F.col("logged_at"))).alias("last_success"),
        F.max(F.when(is_error, F.struct("logged_at", "detail"))).getField("detail").alias("last_error_detail"),
    ).select(
        "stage",
        "entries",
        "errors",
        (F.rint(F.col("errors") / F.col("entries") * F.lit(1e4)) / F.lit(1e4) + F.lit(0.0)).alias("error_rate"),
        "last_success",
        "last_error_detail",
    )
