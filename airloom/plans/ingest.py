"""Landing jobs: deduplicate deliveries, validate and flatten responses, pair snapshots.

Each function takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir, history_chunk_seconds
from airloom.functions.numeric import minutes_between, rnd, utc_date
from airloom.operators import assemble
from airloom.operators.landing import (
    AIR,
    LANDING_KEY,
    POLL_KEY,
    air_records,
    rejects,
    weather_records,
    with_verdicts,
)
from airloom.plans import common
from airloom.schemas import AIR_RECORD_FIELDS, DAY_SLICE_FIELDS, HOURLY_FIELDS, WEATHER_RECORD_FIELDS
from airloom.sources import tables


def landing_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider response of a poll once: the latest delivery, then the greatest body."""
    return common.deliveries(spark, tables_dir).select(*LANDING_KEY, "body", "ingested_at")


def payload_status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality responses with their verdict; rejected ones carry the provider's reason."""
    v = common.verdicts(spark, tables_dir)
    return v.filter(F.col("provider") == F.lit(AIR)).select(*POLL_KEY, "accepted", "reason")


def air_payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = air_records(common.verdicts(spark, tables_dir))
    return recs.select(*POLL_KEY, *[F.col(f"aqicn.{f}").alias(f) for f in AIR_RECORD_FIELDS])


def weather_payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = weather_records(common.verdicts(spark, tables_dir))
    return recs.select(*POLL_KEY, *[F.col(f"openmeteo.{f}").alias(f) for f in WEATHER_RECORD_FIELDS])


def hourly_value_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = weather_records(common.verdicts(spark, tables_dir))
    return recs.select(*POLL_KEY, "hour_index", *[F.col(f"openmeteo.{n}").alias(n) for _, n in HOURLY_FIELDS])


def hourly_day_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = weather_records(common.verdicts(spark, tables_dir))
    return recs.select(*POLL_KEY, *[F.col(f"openmeteo.{n}").alias(n) for _, n in DAY_SLICE_FIELDS])


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(common.verdicts(spark, tables_dir))


def snapshot_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble.snapshot_summary(common.snapshots(spark, tables_dir))


def unpaired_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble.unpaired(common.verdicts(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose first delivery landed more than an hour after the poll."""
    landed = tables.landed(spark, tables_dir)
    groups = landed.groupBy(*LANDING_KEY).agg(
        F.min("ingested_at").alias("first_ingested_at"), F.count(F.lit(1)).alias("deliveries")
    )
    delay = minutes_between(F.col("first_ingested_at"), F.col("fetched_at_utc"))
    return groups.filter(delay > F.lit(60.0)).select(
        *LANDING_KEY, "first_ingested_at", rnd(delay, 2).alias("delay_minutes"), "deliveries"
    )


def payload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing quality per provider.

    Landed rows are counted per exact row, then per response, where the latest
    delivery is also kept and judged; counts and verdicts come from the same two
    aggregations, with no join.
    """
    landed = tables.landed(spark, tables_dir)
    # Partitioned by response once; both groupings use it.
    exact = landed.repartition(*LANDING_KEY).groupBy("city", "fetched_at_utc", "provider", "body", "ingested_at").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_key = exact.groupBy(*LANDING_KEY).agg(
        F.sum("_copies").alias("_landed"),
        F.count(F.lit(1)).alias("_distinct"),
        F.max(F.struct("ingested_at", "body")).alias("_latest"),
    )
    judged = with_verdicts(per_key.withColumn("body", F.col("_latest.body")))
    return judged.groupBy("provider", utc_date(F.col("fetched_at_utc")).alias("fetch_date")).agg(
        F.sum("_landed").cast("long").alias("landed_rows"),
        (F.sum("_landed") - F.sum("_distinct")).cast("long").alias("exact_repeats"),
        (F.sum("_distinct") - F.count(F.lit(1))).cast("long").alias("redeliveries"),
        F.count(F.when(F.col("accepted"), F.lit(1))).cast("long").alias("accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).cast("long").alias("rejected"),
    )


def station_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = air_records(common.verdicts(spark, tables_dir))
    return recs.groupBy("city", F.col("aqicn.station").alias("station")).agg(
        F.min("fetched_at_utc").alias("first_seen"),
        F.max("fetched_at_utc").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
    )


def nearest_weather_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every air reading with the weather response of its city fetched nearest to it, before or after."""
    ensure_checkpoint_dir(spark)
    judged = common.verdicts(spark, tables_dir)
    air = air_records(judged).select(*POLL_KEY, F.struct("aqicn.station", "aqicn.aqi").alias("air"))
    values = F.struct("openmeteo.current_temp_c", "openmeteo.current_wind_kmh", "openmeteo.weathercode")
    weather = weather_records(judged).select(*POLL_KEY, values.alias("weather"))
    polls = air.join(weather, POLL_KEY, "full").checkpoint()
    found = assemble.nearest_weather(polls, history_chunk_seconds(spark))
    gap = F.abs(F.unix_micros("partner.at") - F.unix_micros("fetched_at_utc")) / 60_000_000
    return found.select(
        *POLL_KEY, "air.*", F.col("partner.at").alias("weather_fetched_at"), gap.alias("gap_minutes"), "partner.weather.*"
    )
