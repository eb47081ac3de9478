"""Boundary tables for the scalar features, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airloom.functions.calendar import time_features
from airloom.functions.history import history_features
from airloom.functions.pollution import aqi_category_label, aqi_category_ordinal, pollution_indices
from airloom.functions.targets import target_forecast, target_trend
from airloom.functions.weather import diurnal_stats, heat_index_c, prefer_nonzero, wind_chill_c


def _one(spark, col, schema, value):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "aqi, ordinal",
    [(None, -1), (float("nan"), -1), (-1.0, 5), (-0.5, 0), (0.0, 0), (50.0, 0), (50.9, 0), (51.0, 1),
     (100.0, 1), (101.0, 2), (150.0, 2), (151.0, 3), (200.0, 3), (201.0, 4), (300.0, 4), (301.0, 5), (501.0, 5)],
)
def test_aqi_category_bands(spark, aqi, ordinal):
    assert _one(spark, aqi_category_ordinal(F.col("a")), "a double", aqi) == ordinal


def test_aqi_category_labels(spark):
    df = spark.createDataFrame([(None,), (75.0,), (120.0,), (999.0,)], "a double")
    labels = [r[0] for r in df.select(aqi_category_label(F.col("a"))).collect()]
    assert labels == ["Unknown", "Moderate", "Unhealthy for Sensitive Groups", "Hazardous"]


@pytest.mark.parametrize(
    "hour, peak, night",
    [(5, 0, 1), (6, 0, 0), (7, 1, 0), (9, 1, 0), (10, 0, 0), (16, 0, 0), (17, 1, 0), (19, 1, 0), (20, 0, 0),
     (21, 0, 0), (22, 0, 1)],
)
def test_time_flags(spark, hour, peak, night):
    ts = dt.datetime(2024, 12, 31, hour, 30)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(
        *[c.alias(n) for n, c in time_features(F.col("t")).items()]
    ).first()
    assert (row.is_peak_hour, row.is_night) == (peak, night)
    assert row.day_of_year == 366 and row.season == 0 and row.day_of_week == 1


def test_fallback_treats_zero_as_missing(spark):
    df = spark.createDataFrame([(0.0, 1.5), (None, 2.0), (3.0, 9.0), (0.0, None)], "a double, b double")
    assert [r[0] for r in df.select(prefer_nonzero(F.col("a"), F.col("b"))).collect()] == [1.5, 2.0, 3.0, None]


def test_heat_index_and_wind_chill_thresholds(spark):
    df = spark.createDataFrame([(27.0, 50.0, 10.0), (10.0, 50.0, 10.0), (5.0, 50.0, 4.8), (5.0, 50.0, 10.0)],
                               "t double, h double, w double")
    rows = df.select(heat_index_c(F.col("t"), F.col("h")), wind_chill_c(F.col("t"), F.col("w"))).collect()
    assert rows[0][0] is None and rows[1][1] is None and rows[2][1] is None
    assert rows[3][1] == pytest.approx(2.66, abs=0.011)


def test_pollution_examples(spark):
    df = spark.createDataFrame([(10.0, None, None, None, 50.0, 0.0), (None, None, None, None, 50.0, 5.0)],
                               "pm25 double, aqi double, o3 double, uv double, h double, w double")
    cols = pollution_indices(*[F.col(c) for c in ["pm25", "aqi", "o3", "uv", "h", "w"]])
    rows = df.select(cols["pollution_accumulation_idx"], cols["ventilation_idx"], cols["uv_o3_interaction"]).collect()
    assert rows[0][0] == 150.0
    assert rows[1][1] == 500.0
    assert rows[0][2] == 0.0


def test_diurnal_arrays(spark):
    df = spark.createDataFrame([([],), ([1.0],), ([1.0, 3.0],), ([1.0, None, 3.0],)], "a array<double>")
    cols = diurnal_stats(F.col("a"), F.col("a"))
    rows = df.select(cols["temp_range_c"], cols["temp_variance"]).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (2.0, 1.0), (None, None)]


def test_forecast_targets(spark):
    schema = "f array<struct<avg:double,day:date,max:double,min:double>>, pm double"
    df = spark.createDataFrame(
        [([], 3.0), ([(0.0, None, None, None)], None), ([(16.0, None, None, None)], 10.0),
         ([(15.0, None, None, None)], 10.0), ([(4.0, None, None, None)], 10.0)],
        schema,
    )
    t = target_forecast(F.col("f"))
    rows = df.select(t["target_pm25_day1_avg"], t["target_aqi_cat_day1"], target_trend(F.col("f"), F.col("pm"))).collect()
    assert [tuple(r) for r in rows] == [(None, None, None), (0.0, None, 0), (16.0, 0, 1), (15.0, 0, 0), (4.0, 0, -1)]


def test_history_examples(spark):
    df = spark.createDataFrame([([10.0, 20.0, 60.0],), ([1.0, 2.0, 3.0, 4.0, 5.0, 6.0],), ([],)], "h array<double>")
    cols = history_features(F.col("h"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    first = rows[0]
    assert (first.aqi_lag_1h, first.aqi_lag_3h, first.aqi_lag_6h) == (60.0, 10.0, None)
    assert first.aqi_rolling_3h_mean == 30.0 and first.aqi_rolling_3h_std == 21.6
    assert first.aqi_change_rate_1h == 40.0 and first.aqi_change_rate_6h is None
    assert rows[1].aqi_change_rate_6h == 0.8333
    assert all(v is None for v in rows[2])
