"""Readings as they were known at a moment, on two time axes: when a poll was made and when its responses landed.

A poll is a reading while the latest delivery of each provider is accepted. Every new
delivery can make it a reading, change its index or end it. These versions are kept
as one short list a poll, so what was known about a city's earlier readings at
any moment is found in one window over its polls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir
from airloom.functions.history import HISTORY_LENGTH
from airloom.functions.numeric import number_from_text
from airloom.operators.landing import AIR, LANDING_KEY, POLL_KEY, WEATHER, body_value, with_verdicts
from airloom.operators.sequence import with_previous

#: Earlier polls looked at in the first pass, for so many may not have landed or been usable yet.
NOT_YET_KNOWN = 16


def reading_versions(landed: DataFrame) -> DataFrame:
    """(city, timestamp, served_at, versions) of every poll that was a reading at some time.

    ``versions`` lists (since, until, aqi), oldest first; the last ``until`` is null if
    the poll still is a reading. ``served_at`` is when it first was one.
    """
    known_providers = landed.where(F.col("provider").isin(AIR, WEATHER)).repartition(*POLL_KEY)
    once = known_providers.groupBy(*LANDING_KEY, "ingested_at").agg(F.max("body").alias("body"))
    aqi = number_from_text(body_value(F.col("_v"), "$.data.aqi", "string"))
    judged = with_verdicts(once).select(*POLL_KEY, "provider", "ingested_at", F.struct("accepted", aqi.alias("aqi")).alias("state"))

    by_landing = Window.partitionBy(*POLL_KEY).orderBy("ingested_at")  # rows that landed together see each other
    latest = {p: F.last(F.when(F.col("provider") == p, F.col("state")), ignorenulls=True).over(by_landing) for p in (AIR, WEATHER)}
    states = judged.select(*POLL_KEY, "ingested_at", latest[AIR].alias("air"), latest[WEATHER]["accepted"].alias("weather_ok"))
    states = states.groupBy(*POLL_KEY, "ingested_at").agg(F.first("air").alias("air"), F.first("weather_ok").alias("weather_ok"))
    version = F.struct(
        F.col("ingested_at").alias("since"), F.lead("ingested_at").over(by_landing).alias("until"), F.col("air.aqi").alias("aqi")
    )
    versions = states.select(*POLL_KEY, (F.col("air.accepted") & F.col("weather_ok")).alias("usable"), version.alias("version"))
    return (
        versions.where("usable")
        .groupBy("city", F.col("fetched_at_utc").alias("timestamp"))
        .agg(F.min("version.since").alias("served_at"), F.sort_array(F.collect_list("version")).alias("versions"))
    )


def history_as_served(polls: DataFrame, chunk_seconds: int) -> DataFrame:
    """(city, timestamp, aqi_history) of each poll of :func:`reading_versions`, as known when it was served.

    The history holds the non-null index values of the city's 48 readings before it,
    oldest first. Where too many of the polls looked at were not known yet, more are, until all rows have theirs.
    """
    ensure_checkpoint_dir(polls.sparkSession)
    found, reach, left = [], HISTORY_LENGTH + NOT_YET_KNOWN, None
    while True:
        near = polls if left is None else polls.join(left.select("city").distinct(), "city", "left_semi")
        seen = with_previous(near, "city", "timestamp", reach, ["versions"], "_before", chunk_seconds)
        if left is not None:
            seen = seen.join(left, ["city", "timestamp"], "left_semi")

        def valid(version):
            return (version["since"] <= F.col("served_at")) & F.coalesce(F.col("served_at") < version["until"], F.lit(True))

        known = F.filter(F.flatten(F.transform("_before", lambda poll: poll["versions"])), valid)
        rows = seen.select("city", "timestamp", known.alias("known"), (F.size("_before") < reach).alias("all_seen"))
        enough = F.col("all_seen") | (F.size("known") >= HISTORY_LENGTH)
        newest = F.slice("known", F.greatest(F.size("known") - (HISTORY_LENGTH - 1), F.lit(1)), HISTORY_LENGTH)
        values = F.filter(F.transform(newest, lambda version: version["aqi"]), lambda aqi: aqi.isNotNull())
        rows = rows.select("city", "timestamp", F.when(enough, values).alias("aqi_history")).checkpoint()
        found.append(rows.where("aqi_history is not null"))
        left = rows.where("aqi_history is null").select("city", "timestamp")
        if left.isEmpty():
            return reduce(DataFrame.union, found)
        reach *= 4
