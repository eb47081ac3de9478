"""Nearest neighbours by cosine, from navigable small-world graphs of shards.

Vectors are dealt to shards of a fixed size. Each shard becomes one hierarchical
graph in flat arrays: for every level a table of neighbour positions. A search
descends from the sparse top level to the full bottom one, keeping the best vectors
found so far. Every query visits every shard, in blocks, and the shards' results are
merged. Similarities are computed again in double precision on the original vectors.

Equal vectors stand in the graph once, with their smallest ids: as many as a query
can return, and one more in case the query is among them.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airloom.config import ensure_checkpoint_dir

SHARD_ROWS = 5_000
QUERY_BLOCK = 2_000
NEIGHBOURS = 12
BUILD_WIDTH = 48
SEARCH_WIDTH = 80


class SmallWorld:
    """A graph over the rows of ``unit`` (length one): ``links[level, row]`` holds neighbour rows, -1 where none."""

    def __init__(self, unit: np.ndarray, links: np.ndarray | None = None, entry: int = 0):
        self.unit, self.links, self.entry = unit, links, entry
        self._seen = np.zeros(len(unit), np.int64)
        self._turn = 0

    @classmethod
    def build(cls, unit: np.ndarray, seed: int = 11) -> SmallWorld:
        n = len(unit)
        levels = (-np.log(np.random.default_rng(seed).uniform(1e-12, 1, n)) / math.log(NEIGHBOURS)).astype(int)
        levels = np.minimum(levels, 6)
        self = cls(unit, np.full((levels.max() + 1, n, 2 * NEIGHBOURS), -1, np.int32))
        top = levels[0]
        for row in range(1, n):
            starts = [self.entry]
            for level in range(top, -1, -1):
                if level > levels[row]:
                    starts = [self._near(unit[row], starts, level, 1)[0][1]]
                    continue
                found = self._near(unit[row], starts, level, BUILD_WIDTH)
                starts = [at for _, at in found]
                chosen = self._spread(found, NEIGHBOURS)
                self.links[level, row, : len(chosen)] = chosen
                for other in chosen:
                    self._connect(level, other, row)
            if levels[row] > top:
                self.entry, top = row, levels[row]
        return self

    def _connect(self, level: int, row: int, other: int) -> None:
        links = self.links[level, row]
        free = np.flatnonzero(links < 0)
        if free.size:
            links[free[0]] = other
            return
        every = np.append(links, other)
        near = self.unit[every] @ self.unit[row]
        order = np.argsort(-near)
        chosen = self._spread(list(zip(near[order].tolist(), every[order].tolist(), strict=True)), len(links))
        links[:] = -1
        links[: len(chosen)] = chosen

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours in different directions: each nearer to the row than to those chosen before, then the nearest rest."""
        rows = [at for _, at in found]
        between = self.unit[rows] @ self.unit[rows].T
        chosen: list[int] = []
        for i, (near, _) in enumerate(found):
            if len(chosen) == most:
                break
            if not chosen or between[i, chosen].max() < near:
                chosen.append(i)
        rest = [i for i in range(len(rows)) if i not in set(chosen)]
        return [rows[i] for i in chosen + rest[: most - len(chosen)]]

    def _near(self, query: np.ndarray, starts: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` nearest rows met on a walk from ``starts``, as (similarity, row), nearest first."""
        self._turn += 1
        seen, turn, links, unit = self._seen, self._turn, self.links[level], self.unit
        seen[starts] = turn
        first = list(zip((unit[starts] @ query).tolist(), starts, strict=True))
        best = sorted(first)[-width:]
        open_rows = [(-near, at) for near, at in best]
        open_rows.sort()
        while open_rows:
            near, row = heappop(open_rows)
            if -near < best[0][0] and len(best) >= width:
                break
            around = links[row]
            around = around[around >= 0]
            around = around[seen[around] != turn]
            if not around.size:
                continue
            seen[around] = turn
            for near, at in zip((unit[around] @ query).tolist(), around.tolist(), strict=True):
                if len(best) < width:
                    heappush(best, (near, at))
                elif near > best[0][0]:
                    heappushpop(best, (near, at))
                else:
                    continue
                heappush(open_rows, (-near, at))
        return sorted(best, reverse=True)

    def search(self, query: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        starts = [self.entry]
        for level in range(len(self.links) - 1, 0, -1):
            starts = [self._near(query, starts, level, 1)[0][1]]
        return [at for _, at in self._near(query, starts, 0, width)]


def _usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, k: int, id_col: str, vector_col: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row a shard: its number, vectors, their ids, and the graph's arrays. Unusable vectors take no part."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).distinct()
    order = Window.partitionBy("vector").orderBy("id")
    first = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = max(1, -(-distinct.count() // shard_rows))

    def built(batch: pa.Table) -> pa.Table:
        matrix = _matrix(batch["vector"])
        graph = SmallWorld.build(_unit(matrix))
        return pa.table(
            {
                "shard": batch["shard"][:1],
                "size": pa.array([len(matrix)], pa.int32()),
                "vectors": pa.array([matrix.tobytes()], pa.binary()),
                "ids": pa.array([batch["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                "links": pa.array([graph.links.tobytes()], pa.binary()),
                "entry": pa.array([graph.entry], pa.int32()),
            }
        )

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    schema = "shard int, size int, vectors binary, ids array<array<bigint>>, links binary, entry int"
    return dealt.groupBy("shard").applyInArrow(built, schema).checkpoint()


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``: query_id, rank, vec_id and score.

    A query never finds rows with its own id. Equal scores go to the smaller id.
    Vectors that are null or zero, or hold null or non-finite numbers, take no part
    on either side; all others must have one length. Repeated rows count once. With
    fewer than ``k`` candidates all of them are returned, without any none.
    """
    index = build_index(vectors, k, id_col, vector_col, shard_rows)
    asked = queries.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    asked = asked.where(F.col("id").isNotNull() & _usable(F.col("vector"))).distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    numbers = index.select("shard")
    sent = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    shards = index.count()
    if not shards:
        return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    every = numbers.agg(F.sort_array(F.collect_list("shard")).alias("every")).first()["every"]
    sent = sent.withColumn("shard", F.explode(F.array(*[F.lit(s) for s in every])))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def found(batch: pa.Table, part: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "query": [], "vec_id": [], "score": []}
        if batch.num_rows and part.num_rows:
            row = part.slice(0, 1).to_pylist()[0]
            matrix = np.frombuffer(row["vectors"]).reshape(row["size"], -1)
            links = np.frombuffer(row["links"], np.int32).reshape(-1, row["size"], 2 * NEIGHBOURS)
            graph = SmallWorld(_unit(matrix), links, row["entry"])
            lengths, asked = np.linalg.norm(matrix, axis=1), _matrix(batch["vector"])
            for own, vector, unit in zip(batch["id"].to_pylist(), asked, _unit(asked), strict=True):
                rows = np.array(graph.search(unit)[: 4 * k + 4])
                scores = np.einsum("ij,j->i", matrix[rows], vector) / (lengths[rows] * np.linalg.norm(vector))
                pairs = [(-s, i) for s, r in zip(scores.tolist(), rows.tolist(), strict=True) for i in row["ids"][r] if i != own]
                for score, other in sorted(pairs)[:k]:
                    for column, value in zip(out.values(), (own, vector.tobytes(), other, -score), strict=True):
                        column.append(value)
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.float64())
        return pa.table({name: pa.array(v, kind) for (name, v), kind in zip(out.items(), kinds, strict=True)})

    keys = ("shard", "block")
    results = sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        found, "query_id bigint, query binary, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
