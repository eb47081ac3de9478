"""Series, spells and station changes against plain loops over made-up readings."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from airloom.plans import models
from airloom.plans.series import HOURLY_VALUES, episodes, hourly, weekly_drift
from airloom.schemas import FEATURE_COLUMNS, FEATURE_TYPES

HOUR = dt.timedelta(hours=1)


def _series(seed: int, n: int = 150) -> dict[str, list]:
    """Invented readings: (time, index or null, station) in order of time."""
    rng = random.Random(seed)
    found = {}
    for city in ("busy", "calm", "once"):
        at, rows, station = dt.datetime(2024, 12, 1), [], 1
        for _ in range(1 if city == "once" else n):
            at += dt.timedelta(minutes=rng.choice([5, 40, 60, 300, 3000]))
            station = rng.choice([1, 2, 3]) if rng.random() < 0.08 else station
            rows.append((at, rng.choice([None, 40.0, 160.0, 170.0, 320.0]), station))
        found[city] = rows
    return found


def _frame(spark, series):
    rows = [(city, *row) for city, some in series.items() for row in some]
    return spark.createDataFrame(rows, "city string, timestamp timestamp, aqi double, station_id bigint")


@pytest.mark.parametrize("chunk_hours", [2, 24])
def test_episodes_are_the_longest_unhealthy_runs(spark, chunk_hours):
    series = _series(1)
    expected = set()
    for city, rows in series.items():
        known = [(t, a) for t, a, _ in rows if a is not None]
        for bad, run in groupby(known, key=lambda r: r[1] > 150):
            run = list(run)
            if bad:
                top = max(a for _, a in run)
                mean = round(sum(a for _, a in run) / len(run), 6)
                peak = next(t for t, a in run if a == top)
                expected.add((city, run[0][0], run[-1][0], len(run), mean, top, peak, run[-1] != known[-1]))
    found = episodes(_frame(spark, series), chunk_hours * 3600).withColumn("aqi_mean", F.round("aqi_mean", 6)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_hourly_series_has_every_hour_and_fills_from_earlier_ones(spark):
    series = _series(2, 60)
    frame = _frame(spark, series).withColumns({c: F.col("aqi") for c in HOURLY_VALUES[1:]})
    expected = {}
    for city, rows in series.items():
        hour, end = (r[0].replace(minute=0) for r in (rows[0], rows[-1]))
        value = age = None
        while hour <= end:
            here = [a for t, a, _ in rows if hour <= t < hour + HOUR]
            known = [a for a in here if a is not None]
            value, age = (sum(known) / len(known), 0) if known else (value, None if age is None else age + 1)
            expected[city, hour] = (len(here), value, value, age)
            hour += HOUR
    found = hourly(frame, 24 * 3600).collect()
    assert len(found) == len(expected)
    assert {(r.city, r.hour_start): (r.readings, r.aqi, r.humidity_pct, r.aqi_age_hours) for r in found} == expected


def _features(spark, rows):
    frame = spark.createDataFrame(rows, "city string, timestamp timestamp, aqi double")
    return frame.select(
        *[c if c in frame.columns else F.lit(None).cast(FEATURE_TYPES[c]).alias(c) for c in FEATURE_COLUMNS]
    )


def test_drift_compares_only_with_the_week_before(spark):
    days = {2: 10.0, 4: None, 9: 30.0, 23: 50.0}  # December 2024: Mondays are 2, 9, 16 and 23
    found = weekly_drift(_features(spark, [("a", dt.datetime(2024, 12, d, 5), v) for d, v in days.items()]))
    assert found.count() == 3 * 64
    rows = [tuple(r)[1:] for r in found.where("feature = 'aqi'").orderBy("week_start").drop("feature").collect()]
    assert rows == [
        (dt.date(2024, 12, 2), 2, 0.5, 10.0, None, None),
        (dt.date(2024, 12, 9), 1, 0.0, 30.0, 0.5, 10.0),
        (dt.date(2024, 12, 23), 1, 0.0, 50.0, None, None),
    ]


def test_next_day_forecast_beats_the_current_index(spark, data_root):
    found = models.next_day_forecast(spark, f"{data_root}/sf0.01")
    current = models.feature_frame(spark, f"{data_root}/sf0.01").select("city", "timestamp", "aqi")
    rows = found.join(current, ["city", "timestamp"]).collect()
    assert rows and all(r.predicted is not None for r in rows)
    scored = [r for r in rows if r.label is not None and r.aqi is not None]
    assert sum(abs(r.predicted - r.label) for r in scored) < sum(abs(r.aqi - r.label) for r in scored)
