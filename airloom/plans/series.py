"""Series and spells of a city's readings, and how its features move from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir, history_chunk_seconds
from airloom.functions.numeric import rnd, utc_date
from airloom.functions.pollution import aqi_category_ordinal
from airloom.operators.features import weather_columns
from airloom.operators.sequence import with_earlier_values
from airloom.plans import common
from airloom.plans.analytics import UNHEALTHY_ORDINALS
from airloom.plans.features import feature_frame
from airloom.schemas import NUMERIC_FEATURES

HOUR_US = 3_600_000_000
HOURLY_VALUES = ["aqi", "pm25_iaqi", "temp_c", "humidity_pct", "windspeed_kmh"]


def episodes(readings: DataFrame, chunk_seconds: int) -> DataFrame:
    """Unbroken spells of unhealthy readings of (city, timestamp, aqi); null indices are passed over."""
    unhealthy = aqi_category_ordinal(F.col("aqi")).isin(UNHEALTHY_ORDINALS)
    rows = readings.where(F.col("aqi").isNotNull()).withColumn("_bad", unhealthy).checkpoint()
    known = with_earlier_values(rows, "city", "timestamp", {"_was_bad": "_bad"}, chunk_seconds)
    begins = F.when(F.col("_bad") & ~F.coalesce("_was_bad", F.lit(False)), F.col("timestamp"))
    marked = known.withColumn("_begins", begins).checkpoint()
    placed = with_earlier_values(marked, "city", "timestamp", {"_begun": "_begins"}, chunk_seconds).where("_bad")
    found = placed.groupBy("city", F.coalesce("_begins", "_begun").alias("episode_start")).agg(
        F.max("timestamp").alias("episode_end"),
        F.count("*").alias("readings"),
        F.avg("aqi").alias("aqi_mean"),
        F.max("aqi").alias("aqi_max"),
        F.max(F.struct("aqi", -F.unix_micros("timestamp"))).alias("_peak"),
    )
    last = rows.groupBy("city").agg(F.max("timestamp").alias("_last"))
    return found.join(last, "city").select(
        "city", "episode_start", "episode_end", "readings", "aqi_mean", "aqi_max",
        F.timestamp_micros(-F.col("_peak.col2")).alias("peak_at"),
        (F.col("episode_end") < F.col("_last")).alias("ended"),
    )


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's spells of unhealthy air, with their length and peak."""
    ensure_checkpoint_dir(spark)
    readings = common.readings(spark, tables_dir).select("city", "timestamp", F.col("aqicn.aqi").alias("aqi"))
    return episodes(readings, history_chunk_seconds(spark))


def hourly(readings: DataFrame, chunk_seconds: int) -> DataFrame:
    """One row for each city and hour between its first and last reading, gaps filled with the latest earlier means."""
    hour = F.floor(F.unix_micros("timestamp") / HOUR_US).alias("_hour")
    means = readings.groupBy("city", hour).agg(F.count("*").alias("readings"), *[F.avg(c).alias(c) for c in HOURLY_VALUES])
    means = means.checkpoint()
    every = means.groupBy("city").agg(F.explode(F.sequence(F.min("_hour"), F.max("_hour"))).alias("_hour"))
    rows = every.join(means, ["city", "_hour"], "left").withColumns(
        {"hour_start": F.timestamp_micros(F.col("_hour") * HOUR_US), "_aqi_hour": F.when(F.col("aqi").isNotNull(), F.col("_hour"))}
    )
    filled = [*HOURLY_VALUES, "_aqi_hour"]
    known = with_earlier_values(rows.checkpoint(), "city", "hour_start", {f"_earlier_{c}": c for c in filled}, chunk_seconds)
    return known.select(
        "city",
        "hour_start",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        *[F.coalesce(c, f"_earlier_{c}").alias(c) for c in HOURLY_VALUES],
        (F.col("_hour") - F.coalesce("_aqi_hour", "_earlier__aqi_hour")).alias("aqi_age_hours"),
    )


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gapless hourly series per city, as trend charts and sequence models need."""
    ensure_checkpoint_dir(spark)
    weather = weather_columns()
    readings = common.readings(spark, tables_dir).select(
        "city", "timestamp", "aqicn.aqi", "aqicn.pm25_iaqi", *[weather[c].alias(c) for c in HOURLY_VALUES[2:]]
    )
    return hourly(readings, history_chunk_seconds(spark))


def weekly_drift(features: DataFrame) -> DataFrame:
    """Share of nulls and mean of every numeric feature per city and week, beside those of the week before."""
    week = F.trunc(utc_date(F.col("timestamp")), "week").alias("week_start")
    sums = [x for c in NUMERIC_FEATURES for x in (F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"))]
    weekly = features.groupBy("city", week).agg(F.count("*").alias("row_count"), *sums)
    figures = [
        F.struct(
            F.lit(c).alias("feature"),
            rnd((F.col("row_count") - F.col(f"n_{c}")) / F.col("row_count"), 4).alias("null_share"),
            rnd(F.col(f"mean_{c}"), 4).alias("mean_value"),
        )
        for c in NUMERIC_FEATURES
    ]
    rows = weekly.select("city", "week_start", "row_count", F.inline(F.array(*figures)))
    order = Window.partitionBy("city", "feature").orderBy("week_start")
    last = F.lag(F.struct("week_start", "null_share", "mean_value")).over(order)
    before = F.when(last["week_start"] == F.date_sub("week_start", 7), last)
    return rows.select(
        "*", before["null_share"].alias("previous_null_share"), before["mean_value"].alias("previous_mean_value")
    )


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly null shares and means of the features, to spot changes at a provider."""
    return weekly_drift(feature_frame(spark, tables_dir))
