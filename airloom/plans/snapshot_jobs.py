"""Snapshot document jobs: the whole landing job, the JSON round trip and backfill.

Backfill recomputes features from stored snapshot documents on their own fetch
times, so replaying the same files upserts the same keys and adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from airloom.config import history_chunk_seconds, new_workspace
from airloom.operators import features as feat
from airloom.operators.assemble import snapshot_summary, snapshots_from_verdicts
from airloom.operators.landing import latest_deliveries, rejects, with_verdicts
from airloom.plans import common
from airloom.sinks import snapshots as snapdocs
from airloom.sinks import store
from airloom.sources import tables


def ingest(landed: DataFrame, locations: DataFrame, workspace: str) -> str:
    """Landing job: dedup, validate, quarantine rejects, pair and write snapshots by UTC date.

    Returns the snapshot folder. Rerunning over the same landing rewrites the same
    date folders with the same documents.
    """
    deliveries = latest_deliveries(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged = with_verdicts(deliveries)
        rejects(judged).write.mode("overwrite").parquet(f"{workspace}/quarantine")
        root = f"{workspace}/snapshots"
        snapdocs.write(snapshots_from_verdicts(judged, locations), root)
    finally:
        deliveries.unpersist()
    return root


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "snapshot_ingest")
    landed, locs = tables.landed(spark, tables_dir), tables.locations(spark, tables_dir)
    root = ingest(landed, locs, ws)
    snaps, _ = snapdocs.scan(spark, root)
    return snapshot_summary(snaps)


def snapshot_json_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "snapshot_json_write")
    return _written(spark, tables_dir, ws)[1]


def _written(spark: SparkSession, tables_dir: str, ws: str) -> tuple[str, DataFrame]:
    root = f"{ws}/snapshots"
    snaps = common.snapshots(spark, tables_dir)
    tags = snapdocs.write(snaps, root)
    return root, tags


def snapshot_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots read back from the written documents with the declared schema."""
    ws = new_workspace(spark, "snapshot_json_scan")
    root, _ = _written(spark, tables_dir, ws)
    snaps, unparseable = snapdocs.scan(spark, root)
    unparseable.write.mode("overwrite").parquet(f"{ws}/unparseable_snapshots")
    return snapshot_summary(snaps)


def backfill(spark: SparkSession, snapshot_root: str, workspace: str) -> str:
    """Features of every stored snapshot, upserted into the table; returns the table path."""
    snaps, unparseable = snapdocs.scan(spark, snapshot_root)
    unparseable.write.mode("overwrite").parquet(f"{workspace}/unparseable_snapshots")
    rows = feat.feature_rows(feat.readings(snaps), history_chunk_seconds(spark))
    path = f"{workspace}/{store.FEATURE_DIR}"
    store.upsert(rows, path, f"{workspace}/staging")
    return path


def snapshot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "snapshot_backfill")
    root, _ = _written(spark, tables_dir, ws)
    path = backfill(spark, root, ws)
    return feat.as_value_map(store.read_features(spark, path))
