"""Keyed state tables on Parquet, merged one batch at a time.

A merge reads only the date partitions the batch touches, combines old and new
rows per key, stages the result and then overwrites exactly those partitions.
Streaming jobs use these tables to carry the latest delivery per response and
the readings of every poll from batch to batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airloom.sinks.store import dates_of, delete_folder, on_dates, replace_dates, table_exists


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def merge_partitions(
    incoming: DataFrame,
    path: str,
    schema: T.StructType,
    part_col: str,
    combine: Callable[[DataFrame], DataFrame],
    staging_root: str,
) -> None:
    """Merge ``incoming`` into the table at ``path``; ``combine`` reduces old plus new rows per key.

    ``schema`` includes ``part_col``. Partitions the batch does not touch are left as they are.
    """
    spark = incoming.sparkSession
    names = [f.name for f in schema.fields]
    new = incoming.select(*names)
    dates = dates_of(new, part_col)
    if table_exists(spark, path):
        old = spark.read.schema(schema).parquet(path).where(on_dates(part_col, dates)).select(*names)
        new = old.unionByName(new)
    stage = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    combine(new).select(*names).write.partitionBy(part_col).parquet(stage)
    replace_dates(spark.read.schema(schema).parquet(stage), path, part_col, dates)
    delete_folder(spark, stage)
