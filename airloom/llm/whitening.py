"""Whitening of embeddings: uncorrelated components of equal variance, by distributed matrices.

The centred vectors are the rows of a BlockMatrix. Its transpose times itself is the
scatter matrix, whose few rows and columns, one for each dimension, are decomposed on the driver.
The blocks times the whitening matrix then are the components of all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.config import ensure_checkpoint_dir

ROWS_A_BLOCK = 1024
BLOCK_SCHEMA = T.StructType().add("at", T.StructType().add("row", "long").add("column", "long")).add("matrix", MatrixUDT())
#: Blocks whose products are summed in one task.
BLOCKS_A_TASK = 64
#: Components with a smaller share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Number of vectors and the sums of their entries, exact if these are whole numbers."""

    n: int
    sums: tuple

    def times_n(self, vector: Column) -> Column:
        """n times the difference of a vector from the mean."""
        sums = F.array(*[F.lit(s) for s in self.sums])
        return F.zip_with(vector, sums, lambda entry, total: entry * F.lit(self.n) - total)

    def deviation(self, vector: Column) -> Column:
        """n times n times the squared distance from the mean of a vector of whole numbers; null beyond a long."""
        whole = "decimal(38,0)"
        squares = F.transform(self.times_n(vector), lambda d: (d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast(whole))
        return F.aggregate(squares, F.lit(0).cast(whole), lambda total, s: (total + s).cast(whole)).try_cast("bigint")


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` whose vector has only finite entries, and as many as most of the others have.

    Of sizes that are equally frequent the largest counts.
    """
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)))
    whole = rows.where(vector.isNotNull() & (F.size(vector) > 0) & finite)  # NaN counts as larger than infinity
    sizes = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (sizes["size"] if sizes else 0))


def moments_of(rows: DataFrame, vector_col: str) -> Moments:
    entries = rows.select(F.posexplode(F.col(f"`{vector_col}`")).alias("at", "entry"))
    sums = entries.groupBy("at").agg(F.sum("entry").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    return Moments(sums[0]["n"] if sums else 0, tuple(s["total"] for s in sums))


def _numbered(rows: DataFrame) -> DataFrame:
    """Checkpointed ``rows`` with the ``block`` of each, in which all rows are of one partition, and its ``offset`` there."""
    place = F.monotonically_increasing_id()  # partition times 2^33, plus the row's number there
    part, number = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = rows.withColumn("place", place)
    firsts, before = [], 0
    for at, count in placed.groupBy(part).count().orderBy(part).collect():
        firsts.append((at, before))
        before += -(-count // ROWS_A_BLOCK)
    known = F.broadcast(rows.sparkSession.createDataFrame(firsts, "part bigint, first bigint"))  # one row a partition
    return placed.join(known, part == F.col("part")).select(
        *rows.columns,
        (F.col("first") + F.floor(number / ROWS_A_BLOCK)).alias("block"),
        (number % ROWS_A_BLOCK).alias("offset"),
    )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matrix blocks of (block, values) rows, which come block by block."""

    def made(block: int, rows: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(rows)
        fields = {
            "type": pa.array([1], pa.int8()),
            "numRows": pa.array([len(values)], pa.int32()),
            "numCols": pa.array([values.shape[1]], pa.int32()),
            "colPtrs": pa.array([None], pa.list_(pa.int32())),
            "rowIndices": pa.array([None], pa.list_(pa.int32())),
            "values": pa.array([values.ravel()], pa.list_(pa.float64())),
            "isTransposed": pa.array([True]),
        }
        at = pa.StructArray.from_arrays([pa.array([block]), pa.array([0])], ["row", "column"])
        matrix = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.RecordBatch.from_arrays([at, matrix], ["at", "matrix"])

    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch["block"].to_numpy()
        values = batch["values"].flatten().to_numpy().reshape(len(blocks), -1)
        for rows in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
            if held and blocks[rows[0]] != last:
                yield made(last, held)
                held = []
            last = int(blocks[rows[0]])
            held.append(values[rows])
    if held:
        yield made(last, held)


def _to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, offset, values) of every row of some matrix blocks."""
    for batch in batches:
        for at, matrix in zip(batch["at"], batch["matrix"], strict=True):
            height, width = matrix["numRows"].as_py(), matrix["numCols"].as_py()
            values = matrix["values"].values.to_numpy()
            values = values if matrix["isTransposed"].as_py() else values.reshape(width, height).T.ravel()
            ends = pa.array(np.arange(height + 1, dtype=np.int32) * width)
            block = pa.array(np.full(height, at[0].as_py(), np.int64))
            rows = [block, pa.array(np.arange(height)), pa.ListArray.from_arrays(ends, pa.array(values))]
            yield pa.RecordBatch.from_arrays(rows, ["block", "offset", "values"])


def _scatter(blocks: BlockMatrix, n: int) -> np.ndarray:
    """The transpose of a tall matrix times itself, summed in as many tasks as its length needs."""
    left, right = blocks.transpose()._java_matrix_wrapper, blocks._java_matrix_wrapper._java_model
    tasks = 1 + n // (ROWS_A_BLOCK * BLOCKS_A_TASK)
    product = BlockMatrix(left.call("multiply", right, tasks), blocks.colsPerBlock, blocks.colsPerBlock)
    return product.toLocalMatrix().toArray()


def whiten(rows: DataFrame, moments: Moments, vector_col: str = "vector", components: int = 32) -> DataFrame:
    """``rows`` with their vectors' ``whitened`` components, those of the largest variance first.

    ``rows`` are usable vectors and ``moments`` are theirs. ``explained`` is every
    component's share of the total variance, and ``identity_error`` the largest
    difference between the covariance of ``whitened`` and the identity matrix. A
    component without variance has null as its value. Equal vectors get equal values.
    Columns of ``rows`` that bear a result's name are replaced.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    width, names = len(moments.sums), ("whitened", "explained", "identity_error")
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in names]
    if not moments.n:
        empty = ("array<double>", "array<double>", "double")
        return rows.limit(0).select(*kept, *[F.lit(None).cast(t).alias(c) for t, c in zip(empty, names, strict=True)])
    own = rows.select(F.struct(*kept).alias("row"), F.col(f"`{vector_col}`").alias("vector")).checkpoint()
    numbered = _numbered(own)
    centred = F.transform(moments.times_n(F.col("vector")), lambda d: d / F.lit(float(moments.n)))
    vectors = numbered.select("block", centred.alias("values")).mapInArrow(_to_blocks, BLOCK_SCHEMA)
    blocks = BlockMatrix(callMLlibFunc("createBlockMatrix", vectors, ROWS_A_BLOCK, width, 0, 0), ROWS_A_BLOCK, width)

    variances, directions = np.linalg.eigh(_scatter(blocks, moments.n) / moments.n)
    order = np.argsort(variances)[::-1][:components]
    explained = np.maximum(variances[order], 0) / max(variances.sum(), np.finfo(float).tiny)
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    found = order.size
    if not found:
        nothing = F.array(*[F.lit(None).cast("double")] * explained.size)
        return own.select("row.*", nothing.alias(names[0]), F.lit(explained.tolist()).alias(names[1]), F.lit(None).cast("double").alias(names[2]))

    matrix = Matrices.dense(width, found, (directions[:, order] / np.sqrt(variances[order])).ravel("F"))
    spark = rows.sparkSession
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), matrix)], 1), width, found))
    error = np.abs(_scatter(projected, moments.n) / moments.n - np.eye(found)).max()
    results = callMLlibFunc("getMatrixBlocks", projected._java_matrix_wrapper._java_model).toDF("at", "matrix")
    whitened = results.mapInArrow(_to_rows, "block bigint, offset bigint, values array<double>")

    missing = F.array_repeat(F.lit(None).cast("double"), explained.size - found)
    return numbered.join(whitened, ["block", "offset"]).select(
        "row.*",
        F.concat("values", missing).alias("whitened"),
        F.lit(explained.tolist()).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
