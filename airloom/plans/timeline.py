"""Per-city timeline jobs: recent and latest readings, gaps, clock-time history, observed labels.

Top-k per city uses a ranked window filter, which Spark limits inside each map
task before the shuffle, and latest-per-city is a partial aggregation, so a busy
city never sends more than k rows per task. Sequence and range windows run per
(city, time chunk) with neighbouring rows copied in (see ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir, history_chunk_seconds
from airloom.functions.numeric import minutes_between, rnd, utc_date
from airloom.functions.pollution import aqi_category_ordinal
from airloom.operators.sequence import CHUNK, with_previous, with_time_context
from airloom.plans import common

HOUR_US = 3_600_000_000
RECENT_READINGS = 48
GAP_MINUTES = 120.0


def _aqi_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = common.readings(spark, tables_dir)
    return r.select("city", "timestamp", F.col("aqicn.aqi").alias("aqi"), F.col("aqicn.station").alias("station"))


def recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's latest 48 readings, ranked 1 = newest; null aqi rows count."""
    r = _aqi_readings(spark, tables_dir)
    w = Window.partitionBy("city").orderBy(F.col("timestamp").desc())
    ranked = r.withColumn("recency_rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("recency_rank") <= RECENT_READINGS).select("city", "timestamp", "recency_rank", "aqi")


def latest_readings(r: DataFrame) -> DataFrame:
    """One row per city: its reading with the greatest timestamp (partial aggregation)."""
    latest = F.max_by(F.struct("timestamp", "station", "aqi"), F.col("timestamp"))
    return r.groupBy("city").agg(latest.alias("_l")).select("city", "_l.timestamp", "_l.station", "_l.aqi")


def latest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_readings(_aqi_readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive readings of a city more than two hours apart."""
    ensure_checkpoint_dir(spark)
    r = _aqi_readings(spark, tables_dir).select("city", "timestamp").checkpoint()
    prev = with_previous(r, "city", "timestamp", 1, [], "_prev", history_chunk_seconds(spark))
    start = F.get(F.col("_prev"), 0).getField("timestamp")
    gaps = prev.select(
        "city",
        start.alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        minutes_between(F.col("timestamp"), start).alias("_minutes"),
    )
    return gaps.filter(F.col("_minutes") > F.lit(GAP_MINUTES)).select(
        "city", "gap_start", "gap_end", rnd(F.col("_minutes"), 2).alias("gap_minutes")
    )


def _clock_chunk_seconds(spark: SparkSession) -> int:
    # Range windows look back up to 25 hours; chunks at least that wide keep copies to two.
    return max(history_chunk_seconds(spark), 26 * 3600)


def clock_time_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index lags, means and changes in clock hours, the current reading included."""
    r = _aqi_readings(spark, tables_dir).select("city", "timestamp", "aqi")
    ctx = with_time_context(r, "city", "timestamp", 25 * 3600, 0, _clock_chunk_seconds(spark))
    ctx = ctx.withColumn("_us", F.unix_micros("timestamp"))
    w = Window.partitionBy("city", CHUNK).orderBy("_us")

    def lag_hours(k: int):
        # latest reading in (t - (k+1) h, t - k h]
        frame = w.rangeBetween(-(k + 1) * HOUR_US + 1, -k * HOUR_US)
        return F.max_by(F.col("aqi"), F.col("_us")).over(frame)

    def mean_hours(k: int):
        return F.avg("aqi").over(w.rangeBetween(-k * HOUR_US + 1, 0))

    out = (
        ctx.withColumn("aqi_clock_lag_1h", lag_hours(1))
        .withColumn("aqi_clock_lag_24h", lag_hours(24))
        .withColumn("aqi_clock_mean_3h", rnd(mean_hours(3), 2))
        .withColumn("aqi_clock_mean_24h", rnd(mean_hours(24), 2))
        .filter(F.col("_own"))
    )
    return out.select(
        "city",
        "timestamp",
        "aqi_clock_lag_1h",
        "aqi_clock_lag_24h",
        "aqi_clock_mean_3h",
        "aqi_clock_mean_24h",
        rnd(F.col("aqi") - F.col("aqi_clock_lag_1h"), 4).alias("aqi_clock_change_1h"),
        rnd((F.col("aqi") - F.col("aqi_clock_lag_24h")) / F.lit(24.0), 4).alias("aqi_clock_change_24h"),
    )


def observed_future_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels from later readings: the index 1-2 hours ahead and the next UTC day's mean."""
    ensure_checkpoint_dir(spark)
    r = _aqi_readings(spark, tables_dir).select("city", "timestamp", "aqi").checkpoint()
    ctx = with_time_context(r, "city", "timestamp", 0, 2 * 3600, _clock_chunk_seconds(spark))
    ctx = ctx.withColumn("_us", F.unix_micros("timestamp"))
    w = Window.partitionBy("city", CHUNK).orderBy("_us").rangeBetween(HOUR_US, 2 * HOUR_US - 1)
    ahead = ctx.withColumn("label_aqi_next_1h", F.min_by(F.col("aqi"), F.col("_us")).over(w)).filter(F.col("_own"))

    daily = (
        r.groupBy("city", utc_date(F.col("timestamp")).alias("_day"))
        .agg(F.avg("aqi").alias("_mean"))
        .select("city", F.date_sub(F.col("_day"), 1).alias("_day"), rnd(F.col("_mean"), 2).alias("label_aqi_next_day_mean"))
    )
    keyed = ahead.withColumn("_day", utc_date(F.col("timestamp")))
    joined = keyed.join(daily, ["city", "_day"], "left")
    return joined.select(
        "city",
        "timestamp",
        "label_aqi_next_1h",
        aqi_category_ordinal(F.col("label_aqi_next_1h")).alias("label_cat_next_1h"),
        "label_aqi_next_day_mean",
        aqi_category_ordinal(F.col("label_aqi_next_day_mean")).alias("label_cat_next_day"),
    )
