"""Shared inputs of the named jobs: verdicts, snapshots and readings of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airloom.operators.assemble import snapshots_from_verdicts
from airloom.operators.features import readings as as_readings
from airloom.operators.landing import latest_deliveries, with_verdicts
from airloom.sources import tables


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_deliveries(tables.landed(spark, tables_dir))


def verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_verdicts(deliveries(spark, tables_dir))


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots_from_verdicts(verdicts(spark, tables_dir), tables.locations(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows keyed by (city, timestamp)."""
    return as_readings(snapshots(spark, tables_dir))
