"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airloom.schemas import (
    BACKUP_LINES_SCHEMA,
    FEATURE_DOCS_SCHEMA,
    LANDED_SCHEMA,
    LOCATIONS_SCHEMA,
    RUN_HISTORY_SCHEMA,
)

_SCHEMAS = {
    "landed_payloads": LANDED_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "backup_csv_lines": BACKUP_LINES_SCHEMA,
    "run_history": RUN_HISTORY_SCHEMA,
    "feature_docs": FEATURE_DOCS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_payloads")


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def backup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backup_csv_lines")


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_history")


def feature_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_docs")
