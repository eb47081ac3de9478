"""The chunked sequence windows must equal a plain per-key window for any chunk width."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airloom.operators.sequence import with_previous, with_time_context

UTC = dt.timezone.utc


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 10, 7)
    out = []
    for key, density in [("busy", 0.6), ("sparse", 0.05), ("single", 0.0)]:
        t = base
        count = n if density else 1
        for i in range(count):
            t = t + dt.timedelta(minutes=rnd.choice([1, 7, 55, 61, 180, 60 * 30]))
            value = None if rnd.random() < 0.2 else float(rnd.randint(0, 400))
            out.append((key, t, value))
    return out


@pytest.mark.parametrize("chunk_hours", [1, 5, 24, 24 * 30])
def test_with_previous_matches_per_key_window(spark, chunk_hours):
    rows = _rows(7, 300)
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    got = with_previous(df, "k", "ts", 48, ["v"], "prev", chunk_hours * 3600)
    got = {(r.k, r.ts): [e.v for e in r.prev] for r in got.collect()}
    by_key = {}
    for k, ts, v in rows:
        by_key.setdefault(k, []).append((ts, v))
    for k, series in by_key.items():
        series.sort()
        for i, (ts, _) in enumerate(series):
            expected = [v for _, v in series[max(0, i - 48):i]]
            assert got[(k, ts)] == expected


def test_time_context_range_window_matches(spark):
    rows = _rows(11, 200)
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    from pyspark.sql import Window

    ctx = with_time_context(df, "k", "ts", 25 * 3600, 0, 26 * 3600).withColumn("_us", F.unix_micros("ts"))
    w = Window.partitionBy("k", "_chunk").orderBy("_us").rangeBetween(-24 * 3_600_000_000 + 1, 0)
    got = ctx.withColumn("m", F.avg("v").over(w)).filter("_own").collect()
    got = {(r.k, r.ts): r.m for r in got}
    for k, ts, _ in rows:
        window = [v for k2, t2, v in rows if k2 == k and ts - dt.timedelta(hours=24) < t2 <= ts and v is not None]
        expected = sum(window) / len(window) if window else None
        assert (got[(k, ts)] is None) == (expected is None)
        if expected is not None:
            assert abs(got[(k, ts)] - expected) < 1e-9
