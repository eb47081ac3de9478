"""Job settings read from the Spark session.

Jobs write tables, quarantines and stream checkpoints below one shared folder:
``spark.airloom.workspace`` when set, else the cluster's ``spark.checkpoint.dir``,
else the SparkContext's checkpoint folder, else a folder inside the session's
``spark.sql.warehouse.dir``. On a cluster the folder must be one that all executors
share; a local master may use any.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.airloom.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"
CHUNK_HOURS_CONF = "spark.airloom.historyChunkHours"

DEFAULT_CHUNK_HOURS = 24


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError(f"set {WORKSPACE_CONF} or {CHECKPOINT_CONF} to a folder that all executors share")
        root = warehouse.rstrip("/") + "/airloom_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the shared root when it has none."""
    root = shared_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/airloom/{job}-{uuid.uuid4().hex[:12]}"


def history_chunk_seconds(spark: SparkSession) -> int:
    return int(float(spark.conf.get(CHUNK_HOURS_CONF, str(DEFAULT_CHUNK_HOURS))) * 3600)
