"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airloom.config import ensure_checkpoint_dir

#: Text bytes that a Python helper handles at a time, so that memory follows the longest text, not the batch.
SLICE_BYTES = 2_000_000


def _return_memory() -> None:
    """Give memory that earlier batches needed back to the system, as Python workers live on from job to job."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list]:
    """The values of a string or binary array in lists of about ``limit`` bytes each."""
    start = held = 0
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    for at, size in enumerate(sizes):
        if held and held + size > limit:
            yield texts.slice(start, at - start).to_pylist()
            start, held = at, 0
        held += size
    if start < len(sizes):
        yield texts.slice(start).to_pylist()
    _return_memory()


def with_struct(docs: DataFrame, made: Column, fields: list[str], prefix: str = "__made") -> DataFrame:
    """``docs`` plus the fields of a struct column; a column of ``docs`` with such a name is replaced."""
    taken = {f.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    return docs.select(*kept, made.alias(prefix)).select(
        *kept, *[F.col(f"{prefix}.{f}").alias(f) for f in fields]
    )


def smallest_by_hash(rows: DataFrame, group: str, most: int) -> DataFrame:
    """At most ``most`` rows of each ``group``, those with the smallest hashes of ``id``, which is unique in a group.

    Counts of hash ranges show which ranges a group needs, and only their rows are
    ranked: no task sees a whole group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.withColumn("hash_range", F.shiftright(F.xxhash64("id"), 48)).checkpoint()
    counts = ranged.groupBy(group, "hash_range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("hash_range").rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(F.col("before") < most)
    order = Window.partitionBy(group).orderBy(F.xxhash64("id"), "id")
    ranked = ranged.join(needed.select(group, "hash_range"), [group, "hash_range"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select(*rows.columns)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))



def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to the new folder ``path`` and read back.

    What their computation shuffled is removed at once, not when the driver happens to collect garbage.
    """
    spark, setting = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    return spark.read.schema(rows.schema).parquet(path)
