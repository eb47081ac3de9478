"""Skew-safe per-entity sequence windows.

A window partitioned by city alone sends every reading of a busy city to one
task. These operators partition by (city, time chunk) instead and bring in the
few neighbouring rows each chunk needs from the chunks around it, so results are
exactly those of the per-city window while no task holds more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


CHUNK = "_chunk"


def _chunk_of(micros: Column, chunk_seconds: int) -> Column:
    return F.floor(micros / F.lit(chunk_seconds * 1_000_000)).cast("long")


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    n: int,
    fields: list[str],
    out: str,
    chunk_seconds: int,
) -> DataFrame:
    """Adds ``out``: the up-to-``n`` rows of the same ``key`` just before each row by ``ts``,
    oldest first, as an array of structs (``ts`` plus ``fields``; null values kept).

    Rows are windowed within (key, chunk). The first ``n`` rows of a chunk also need
    the last ``n`` rows before the chunk: those lie among the last ``n`` rows of the
    ``n`` preceding non-empty chunks, a table of at most ``n`` entries per chunk.
    """
    entry = F.struct(F.col(ts), *[F.col(f) for f in fields])
    base = df.withColumn(CHUNK, _chunk_of(F.unix_micros(F.col(ts)), chunk_seconds))
    w = Window.partitionBy(key, CHUNK).orderBy(ts)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    win = (
        base.withColumn("_prev_in", F.collect_list(entry).over(w.rowsBetween(-n, -1)))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_cnt", F.count(F.lit(1)).over(whole))
    )

    tails = (
        win.filter(F.col("_cnt") - F.col("_rn") < n)
        .groupBy(key, CHUNK)
        .agg(F.sort_array(F.collect_list(entry)).alias("_tail"))
    )
    wc = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(-n, -1)
    carry = tails.select(
        key, CHUNK, _last_n(F.flatten(F.collect_list("_tail").over(wc)), n).alias("_carry")
    )

    prev_in = F.col("_prev_in")
    no_entries = F.filter(prev_in, lambda x: F.lit(False))
    # One join for every row: the window output keeps its (key, chunk) partitioning, so
    # only the small carry table moves; rows past the first n of a chunk ignore it.
    joined = win.join(carry, [key, CHUNK], "left")
    prev = F.when(F.col("_rn") > n, prev_in).otherwise(
        _last_n(F.concat(F.coalesce(F.col("_carry"), no_entries), prev_in), n)
    )
    return joined.withColumn(out, prev).drop("_prev_in", "_rn", "_cnt", "_carry", CHUNK)


def with_time_context(
    df: DataFrame,
    key: str,
    ts: str,
    lookback_seconds: int,
    lookahead_seconds: int,
    chunk_seconds: int,
) -> DataFrame:
    """Copies rows into the neighbouring time chunks that need them as context.

    A range window over ``[t - lookback, t + lookahead]`` partitioned by (key, ``_chunk``)
    then sees every row it would see partitioned by key alone. ``_own`` marks the row's
    own chunk; callers keep only those rows after the window.
    """
    micros = F.unix_micros(F.col(ts))
    own = _chunk_of(micros, chunk_seconds)
    first = _chunk_of(micros - F.lit(lookahead_seconds * 1_000_000), chunk_seconds)
    final = _chunk_of(micros + F.lit(lookback_seconds * 1_000_000), chunk_seconds)
    return (
        df.withColumn("_own_chunk", own)
        .withColumn(CHUNK, F.explode(F.sequence(first, final)))
        .withColumn("_own", F.col(CHUNK) == F.col("_own_chunk"))
        .drop("_own_chunk")
    )


def with_earlier_values(df: DataFrame, key: str, ts: str, values: dict[str, str], chunk_seconds: int) -> DataFrame:
    """Adds, for each ``new name: column`` of ``values``, the latest non-null value among the key's earlier rows.

    However long ago that value was, null before the first. Rows are windowed within
    (key, chunk); what earlier chunks hand on is one row per chunk. ``df`` is read
    twice, and ``ts`` must be unique within a key.
    """
    base = df.withColumn(CHUNK, _chunk_of(F.unix_micros(F.col(ts)), chunk_seconds))
    latest = {out: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(ts), F.col(c).alias("value")))) for out, c in values.items()}
    chunks = base.groupBy(key, CHUNK).agg(*[value.alias(f"_carry_{out}") for out, value in latest.items()])
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        key, CHUNK, *[F.last(f"_carry_{out}", ignorenulls=True).over(before)["value"].alias(f"_carry_{out}") for out in values]
    )
    within = Window.partitionBy(key, CHUNK).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    seen = base.select("*", *[F.last(c, ignorenulls=True).over(within).alias(f"_seen_{out}") for out, c in values.items()])
    return seen.join(carry, [key, CHUNK], "left").select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.coalesce(f"_seen_{out}", f"_carry_{out}").alias(out) for out in values]
    )
