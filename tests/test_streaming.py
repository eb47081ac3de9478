"""Streaming jobs batch by batch: what they read, and what late readings change."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from airloom.streaming import history
from airloom.streaming.landing import DATE

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)
SCHEMA = "city string, timestamp timestamp, aqi double"


def plain_history(rows: dict) -> dict:
    """Non-null values among the 48 readings before each one, oldest first."""
    found = {}
    for city in {c for c, _ in rows}:
        times = sorted(t for c, t in rows if c == city)
        for i, t in enumerate(times):
            found[city, t] = [rows[city, u] for u in times[max(0, i - 48) : i] if rows[city, u] is not None]
    return found


@pytest.fixture
def batches():
    """Made-up readings of two months, with a gap and a very late reading, in the batches in which they arrive."""
    rng = random.Random(5)
    hours = [h for h in range(0, 24 * 60, 3) if not 24 * 20 < h < 24 * 33]
    rows = [("busy", START + dt.timedelta(hours=h), rng.choice([None, 10.0, 55.0, 160.0])) for h in hours]
    rows += [("rare", START + dt.timedelta(days=d), float(d)) for d in range(0, 60, 7)]
    early = [r for r in rows if r[1] < START + dt.timedelta(days=50)]
    late = [("busy", START + dt.timedelta(days=5, minutes=7), 300.0)]
    return [early, [r for r in rows if r not in early][:60], late + [r for r in rows if r not in early][60:]]


def test_histories_follow_each_batch_and_read_only_needed_days(spark, tmp_path, batches, monkeypatch):
    seen, redone = {}, []
    around = history.history_around

    def watched(series, days, touched, chunk_seconds):
        rows = around(series, days, touched, chunk_seconds)
        busy = history.days_around(days, touched).where("city = 'busy'")
        redone.append((rows.where("city = 'busy'"), {r[0] for r in busy.select(DATE).collect()}))
        return rows

    monkeypatch.setattr(history, "history_around", watched)
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/readings")
        history.run_history(spark, f"{tmp_path}/readings", str(tmp_path), 86400)
        seen |= {(c, t.replace(tzinfo=None)): aqi for c, t, aqi in batch}
        stored = history.read_history(spark, f"{tmp_path}/history").collect()
        zone = {(r.city, r.timestamp.astimezone(UTC).replace(tzinfo=None)): r.aqi_history for r in stored}
        assert zone == plain_history(seen) and len(stored) == len(seen)
    rows, dates = redone[-1]
    late, newest = START.date() + dt.timedelta(days=5), START.date() + dt.timedelta(days=50)
    assert late in dates and not any(late + dt.timedelta(days=8) < d < late + dt.timedelta(days=35) for d in dates)
    assert rows.where((F.col(DATE) > late) & (F.col(DATE) < newest)).count() <= 48 + 8
    scans = re.findall(r"PartitionFilters: \[(.*?)\]", rows._jdf.queryExecution().executedPlan().toString())
    assert scans and all("fetch_date" in filters for filters in scans)
