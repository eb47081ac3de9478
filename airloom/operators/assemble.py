"""Snapshots: the accepted air and weather records of one poll, with the place's coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.operators.landing import (
    AIR,
    POLL_KEY,
    WEATHER,
    air_records,
    latest_deliveries,
    weather_records,
    with_verdicts,
)
from airloom.operators.sequence import with_earlier_values


def city_match_key(city: Column) -> Column:
    """Registry names match landed names after trimming and ignoring case."""
    return F.lower(F.trim(city))


def coordinates(locations: DataFrame) -> DataFrame:
    """One (match key, latitude, longitude) per registry name; the greatest location_id wins."""
    best = F.max_by(F.struct("latitude", "longitude"), F.col("location_id"))
    return (
        locations.groupBy(city_match_key(F.col("city")).alias("_city_key"))
        .agg(best.alias("_coords"))
        .select("_city_key", F.col("_coords.latitude").alias("latitude"), F.col("_coords.longitude").alias("longitude"))
    )


def pair_records(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join of the two records of a poll; a poll missing either side gives no snapshot."""
    return air.join(weather, POLL_KEY, "inner")


def attach_coordinates(snapshots: DataFrame, locations: DataFrame) -> DataFrame:
    keyed = snapshots.withColumn("_city_key", city_match_key(F.col("city")))
    return keyed.join(coordinates(locations), "_city_key", "left").drop("_city_key")


def snapshots_from_verdicts(verdicts: DataFrame, locations: DataFrame) -> DataFrame:
    """Snapshot rows: city, fetched_at_utc, latitude, longitude, hour_index, aqicn, openmeteo."""
    paired = pair_records(air_records(verdicts), weather_records(verdicts))
    with_coords = attach_coordinates(paired, locations)
    return with_coords.select(*POLL_KEY, "latitude", "longitude", "hour_index", "aqicn", "openmeteo")


def build_snapshots(landed: DataFrame, locations: DataFrame) -> DataFrame:
    return snapshots_from_verdicts(with_verdicts(latest_deliveries(landed)), locations)


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """The flat columns reported for a snapshot."""
    return snapshots.select(
        *POLL_KEY,
        "latitude",
        "longitude",
        F.col("aqicn.station").alias("station"),
        F.col("aqicn.aqi").alias("aqi"),
        F.col("aqicn.dominant_pollutant").alias("dominant_pollutant"),
        F.col("openmeteo.current_temp_c").alias("current_temp_c"),
        F.col("openmeteo.weathercode").alias("weathercode"),
    )


def unpaired(verdicts: DataFrame) -> DataFrame:
    """Accepted responses whose partner of the same poll is missing or rejected.

    One pass over the poll key: the deliveries of a poll are already co-partitioned
    by :func:`latest_deliveries`, so the grouping adds no exchange.
    """
    per_poll = verdicts.groupBy(*POLL_KEY).agg(
        F.max(F.when(F.col("provider") == F.lit(AIR), F.lit(1))).alias("_air_landed"),
        F.max(F.when((F.col("provider") == F.lit(AIR)) & F.col("accepted"), F.lit(1))).alias("_air_ok"),
        F.max(F.when(F.col("provider") == F.lit(WEATHER), F.lit(1))).alias("_met_landed"),
        F.max(F.when((F.col("provider") == F.lit(WEATHER)) & F.col("accepted"), F.lit(1))).alias("_met_ok"),
    )
    air_side = per_poll.filter(F.col("_air_ok").isNotNull() & F.col("_met_ok").isNull()).select(
        *POLL_KEY,
        F.lit(AIR).alias("provider"),
        F.when(F.col("_met_landed").isNull(), F.lit("missing")).otherwise(F.lit("rejected")).alias("partner_state"),
    )
    met_side = per_poll.filter(F.col("_met_ok").isNotNull() & F.col("_air_ok").isNull()).select(
        *POLL_KEY,
        F.lit(WEATHER).alias("provider"),
        F.when(F.col("_air_landed").isNull(), F.lit("missing")).otherwise(F.lit("rejected")).alias("partner_state"),
    )
    return air_side.unionByName(met_side)


def nearest_weather(polls: DataFrame, chunk_seconds: int) -> DataFrame:
    """``polls`` with an air record, each with the weather record of its city fetched nearest to it as ``partner``.

    ``polls`` has one row per (city, fetched_at_utc) with the structs ``air`` and ``weather``,
    either of which may be null. At equal distance the earlier record counts; a city without
    weather gives null. Searches run in both directions of time, split by time chunk.
    """
    weather = F.when(F.col("weather").isNotNull(), F.struct(F.col("fetched_at_utc").alias("at"), "weather"))
    mirrored = F.timestamp_micros(-F.unix_micros("fetched_at_utc"))
    rows = polls.select("city", "fetched_at_utc", mirrored.alias("_mirrored"), "air", weather.alias("_own"))
    rows = with_earlier_values(rows, "city", "fetched_at_utc", {"_before": "_own"}, chunk_seconds)
    rows = with_earlier_values(rows, "city", "_mirrored", {"_after": "_own"}, chunk_seconds)
    own, now = F.col("_own"), F.unix_micros("fetched_at_utc")
    to_before, to_after = now - F.unix_micros("_before.at"), F.unix_micros("_after.at") - now
    closest = F.when(to_after < to_before, F.col("_after")).otherwise(F.coalesce("_before", "_after"))
    return rows.where("air is not null").select("city", "fetched_at_utc", "air", F.coalesce(own, closest).alias("partner"))
