"""Daily air-quality reports over the readings, grouped by city and UTC day.

Every report aggregates partially before its shuffle, so a busy city costs one
partial row per map task and group, not one row per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.numeric import rnd, utc_date
from airloom.functions.pollution import aqi_category_ordinal
from airloom.plans import common

UNHEALTHY_ORDINALS = [3, 4, 5]
PERCENTILES = [0.5, 0.9, 0.99]
PERCENTILE_ACCURACY = 10_000


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = common.readings(spark, tables_dir)
    return r.select(
        "city",
        utc_date(F.col("timestamp")).alias("fetch_date"),
        F.col("aqicn.aqi").alias("aqi"),
        F.col("aqicn.dominant_pollutant").alias("dominant_pollutant"),
        F.col("aqicn.pm25_iaqi").alias("pm25_iaqi"),
        F.col("aqicn.forecast_pm25").alias("forecast_pm25"),
        "timestamp",
    )


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _daily(spark, tables_dir)
    return d.groupBy("city", "fetch_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("aqi").alias("aqi_readings"),
        rnd(F.avg("aqi"), 2).alias("aqi_mean"),
        F.max("aqi").alias("aqi_max"),
        F.count(F.when(aqi_category_ordinal(F.col("aqi")).isin(UNHEALTHY_ORDINALS), F.lit(1))).alias(
            "unhealthy_readings"
        ),
        F.mode("dominant_pollutant", deterministic=True).alias("dominant_poll_mode"),
    )


def daily_aqi_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the index per city and day."""
    d = _daily(spark, tables_dir).filter(F.col("aqi").isNotNull())
    q = F.percentile_approx("aqi", PERCENTILES, PERCENTILE_ACCURACY)
    agg = d.groupBy("city", "fetch_date").agg(F.count(F.lit(1)).alias("aqi_count"), q.alias("_q"))
    return agg.select(
        "city",
        "fetch_date",
        "aqi_count",
        F.col("_q")[0].alias("aqi_p50"),
        F.col("_q")[1].alias("aqi_p90"),
        F.col("_q")[2].alias("aqi_p99"),
    )


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day PM2.5 forecasts against the PM2.5 observed that day, per city and day."""
    d = _daily(spark, tables_dir)
    next_day = F.date_add("fetch_date", 1)
    usable = F.filter("forecast_pm25", lambda f: f["avg"].isNotNull() & (f["day"] == next_day))
    none = F.lit(None).cast("double")

    def value(day: Column, forecast: Column, observed: Column) -> Column:
        return F.struct(day.alias("target_date"), forecast.alias("forecast"), observed.alias("observed"))

    forecasts = F.coalesce(F.transform(usable, lambda f: value(next_day, f["avg"], none)), F.array())
    values = F.concat(forecasts, F.array(value(F.col("fetch_date"), none, F.col("pm25_iaqi"))))
    days = (
        d.select("city", F.inline(values))
        .groupBy("city", "target_date")
        .agg(
            F.count("forecast").alias("forecast_count"),
            F.avg("forecast").alias("_fmean"),
            F.count("observed").alias("observed_count"),
            F.avg("observed").alias("_omean"),
        )
        .where("forecast_count > 0 and observed_count > 0")
    )
    fmean = rnd(F.col("_fmean"), 2)
    omean = rnd(F.col("_omean"), 2)
    return days.select(
        "city",
        "target_date",
        "forecast_count",
        fmean.alias("forecast_mean"),
        "observed_count",
        omean.alias("observed_mean"),
        rnd(F.abs(fmean - omean), 2).alias("abs_error"),
    )
