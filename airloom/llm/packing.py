"""Packing token sequences of a fixed length with little padding, as a cutting-stock problem.

Documents longer than a sequence are cut into full sequences and a rest. The
lengths of all pieces, rounded up to a few hundred sizes, form a histogram. Column
generation solves a linear program over patterns, the ways to fill one sequence with
sizes: a knapsack by dynamic programming finds the pattern that the current prices
make most worthwhile, until none helps. The patterns are rounded down to whole
sequences, what is left is filled largest first, and every pattern's places go to the
documents by their rank within a size.

Only the histogram reaches the driver. Its size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airloom.config import ensure_checkpoint_dir

#: Lengths are rounded up to this many steps of a full sequence.
STEPS = 256


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The dearest way to fill ``room`` with sizes 1.. at ``prices``, by dynamic programming over the room used."""
    worth, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for used in range(1, room + 1):
        options = prices[:used] + worth[used - 1 :: -1][:used]
        taken[used] = options.argmax()
        worth[used] = options[taken[used]]
        if worth[used - 1] >= worth[used]:
            worth[used], taken[used] = worth[used - 1], -1
    pattern, used = np.zeros(len(prices), np.int64), room
    while used > 0:
        if taken[used] < 0:
            used -= 1
        else:
            pattern[taken[used]] += 1
            used -= taken[used] + 1
    return float(worth[room]), pattern


def solve_patterns(demand: np.ndarray, most_rounds: int = 5_000) -> list[tuple[np.ndarray, int]]:
    """(pattern, sequences) that hold ``demand[i]`` pieces of size ``i + 1`` in sequences of size ``len(demand)``."""
    room, needed = len(demand), np.flatnonzero(demand)
    if not needed.size:
        return []
    patterns = np.zeros((len(needed), room), np.int64)
    patterns[np.arange(len(needed)), needed] = room // (needed + 1)
    inverse = np.diag(1.0 / (room // (needed + 1)))
    amounts = inverse @ demand[needed]
    for _ in range(most_rounds):
        prices = np.zeros(room)
        prices[needed] = inverse.sum(0)
        worth, pattern = best_pattern(prices, room)
        if worth <= 1 + 1e-7:
            break
        enters = inverse @ pattern[needed]
        limits = np.where(enters > 1e-9, amounts / np.where(enters > 1e-9, enters, 1), np.inf)
        leaves = int(limits.argmin())
        amount = limits[leaves]
        amounts = np.maximum(amounts - amount * enters, 0)
        amounts[leaves] = amount
        inverse[leaves] /= enters[leaves]
        others = np.arange(len(needed)) != leaves
        inverse[others] -= np.outer(enters[others], inverse[leaves])
        patterns[leaves] = pattern
    whole = np.floor(amounts + 1e-9).astype(np.int64)
    left = demand - whole @ patterns
    while (left < 0).any():  # rounding errors of large counts
        over = int(np.flatnonzero(left < 0)[0])
        at = int(np.flatnonzero((patterns[:, over] > 0) & (whole > 0))[0])
        whole[at] -= 1
        left += patterns[at]
    found = [(patterns[i], int(n)) for i, n in enumerate(whole) if n]
    while left.any():
        free, pattern = room, np.zeros(room, np.int64)
        for size in range(room, 0, -1):
            fit = min(free // size, left[size - 1])
            pattern[size - 1] = fit
            free -= fit * size
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        found.append((pattern, times))
    return found


def _places(patterns: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """Runs of ranks by size: (size and first rank in one key, pieces a sequence, first sequence), sorted by key."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in patterns:
        for size in np.flatnonzero(pattern).tolist():
            each = int(pattern[size])
            rows.append(((size + 1 << 48) + taken.get(size, 0), each, sequence))
            taken[size] = taken.get(size, 0) + each * times
        sequence += times
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows), strict=True)) if rows else (np.zeros(0, np.int64),) * 3


def cut_pieces(docs: DataFrame, ids_col: str = "ids", capacity: int = 2048) -> DataFrame:
    """One row for each piece of a document's token ids: ``start``, ``length``, ``doc_tokens`` and its ``ids``.

    ``ids_col`` holds 4 bytes a token. Pieces are full sequences and then the rest; a document without ids has none.
    """
    taken = {"start", "length", "doc_tokens", "ids", ids_col.lower()}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    tokens = F.floor(F.octet_length(f"`{ids_col}`") / 4).cast("bigint")
    starts = F.when(tokens > 0, F.sequence(F.lit(0).cast("bigint"), tokens - 1, F.lit(capacity).cast("bigint")))
    rows = docs.select(*kept, F.col(f"`{ids_col}`").alias("__all"), tokens.alias("doc_tokens"), F.explode(starts).alias("start"))
    length = F.least(F.lit(capacity).cast("bigint"), F.col("doc_tokens") - F.col("start"))
    part = F.substring("__all", (F.col("start") * 4 + 1).cast("int"), (length * 4).cast("int"))
    return rows.select(*kept, "start", length.alias("length"), "doc_tokens", part.alias("ids"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence that holds each, and where it begins there.

    ``length`` must lie between 1 and ``capacity``. Pieces of a sequence follow one
    another without gaps; what is left of it is padding. ``order`` ranks pieces of one
    size; ties take any order. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    step = -(-capacity // STEPS)
    sized = pieces.withColumns(
        {"__size": F.least(F.ceil(F.col("length") / step).cast("int"), F.lit(capacity // step)), "__part": F.spark_partition_id()}
    ).checkpoint()
    counts = sized.groupBy("__size", "__part").agg(F.count("*").alias("n"))
    histogram = counts.groupBy("__size").agg(F.sum("n").alias("n")).collect()
    demand = np.zeros(capacity // step, np.int64)
    for row in histogram:
        demand[row["__size"] - 1] = row["n"]
    keys, each, first = _places(solve_patterns(demand))

    before = Window.partitionBy("__size").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("__size", "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__base"))
    within = Window.partitionBy("__size", "__part").orderBy(*order)
    ranked = sized.withColumn("__rank", F.row_number().over(within) - 1).join(bases, ["__size", "__part"])

    @F.arrow_udf("bigint")
    def sequence_of(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = (sizes.to_numpy(zero_copy_only=False).astype(np.int64) << 48) + ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, wanted, "right") - 1
        return pa.array(first[at] + (wanted - keys[at]) // each[at], pa.int64())

    placed = ranked.withColumn("sequence_id", sequence_of("__size", (F.col("__base") + F.col("__rank")).cast("bigint")))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("bigint")
    return placed.withColumn("offset", offset).drop("__size", "__part", "__rank", "__base")
