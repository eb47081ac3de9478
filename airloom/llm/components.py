"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir


def _star(links: DataFrame) -> DataFrame:
    """Hang every node and its neighbours below the smallest of them, in two half-steps.

    The first joins larger neighbours to the smallest one, the second joins a node
    and its smaller neighbours. Both keep what is connected and shorten paths.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    large = large.where("a <> b").distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(lowest, "a").select(
        F.explode(F.array(F.struct(F.col("a"), F.col("least")), F.struct(F.col("b").alias("a"), F.col("least")))).alias("x")
    )
    return small.select(F.col("x.a").alias("a"), F.col("x.least").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that a link of (a, b) touches; a component is named by its smallest node.

    Each pass is written to the shared checkpoint folder, so a lost executor costs one pass at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = links.checkpoint(), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        links, before = _star(links).checkpoint(), mark
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
