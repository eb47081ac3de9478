"""Landing: collapse repeated deliveries, validate provider responses, flatten them.

Each body is parsed once into a VARIANT; validation and every
extracted field navigate that binary value instead of re-parsing the text.
Malformed JSON parses to null and is rejected with its whole body as the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.numeric import number_from_text, utc_hour
from airloom.schemas import (
    CURRENT_WEATHER_KEYS,
    DAY_SLICE_FIELDS,
    FORECAST_TYPE,
    HOURLY_FIELDS,
    IAQI_FIELDS,
)

AIR = "airq"
WEATHER = "meteo"
POLL_KEY = ["city", "fetched_at_utc"]
LANDING_KEY = ["city", "fetched_at_utc", "provider"]
DAY_HOURS = 24


def latest_deliveries(landed: DataFrame, co_partition: bool = True) -> DataFrame:
    """One row per (city, fetched_at_utc, provider): the greatest ingested_at, then the greatest body.

    With ``co_partition`` the rows are hash-partitioned by the poll key first, so the
    aggregation, and the later pairing of the two providers of a poll, need no further
    exchange.
    """
    src = landed.repartition(*POLL_KEY) if co_partition else landed
    latest = F.max(F.struct(F.col("ingested_at"), F.col("body"))).alias("_latest")
    return src.groupBy(*LANDING_KEY).agg(latest).select(
        *LANDING_KEY, F.col("_latest.body").alias("body"), F.col("_latest.ingested_at").alias("ingested_at")
    )


def parsed_body(body: Column) -> Column:
    """A body as an array of one VARIANT value, or of none if the text is not one JSON value and nothing else.

    A JSON parser stops after the first value, so the text is parsed as the first element of a
    list whose second one is the text's hash. Only a text that holds exactly one value leaves the
    hash in its place. :func:`body_value` reads from the first element without copying it out.
    """
    mark = F.xxhash64(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.filter(F.array(listed), lambda v: F.coalesce(F.try_variant_get(v, "$[1]", "bigint") == mark, F.lit(False)))


def body_value(v: Column, path: str, type_: str | None = None) -> Column:
    """The value at ``path`` of a parsed body, as a VARIANT or cast to ``type_``; null where it does not fit."""
    path = path.replace("$", "$[0]", 1)
    if type_ is None:
        return F.variant_get(v, path, "variant")
    return F.try_variant_get(v, path, type_)


def _present(v: Column, path: str) -> Column:
    # A key holding JSON null is a variant null, not SQL NULL, so it counts as present.
    return body_value(v, path).isNotNull()


def air_verdict(v: Column, body: Column) -> tuple[Column, Column]:
    """(accepted, reason) of an air-quality response: status must be exactly "ok"."""
    accepted = v.isNotNull() & F.coalesce(body_value(v, "$.status", "string") == F.lit("ok"), F.lit(False))
    data = body_value(v, "$.data")
    data_is_text = F.coalesce(F.schema_of_variant(data) == F.lit("STRING"), F.lit(False))
    reason = F.when(~accepted, F.when(data_is_text, body_value(v, "$.data", "string")).otherwise(body))
    return accepted, reason


def weather_missing_keys(v: Column) -> Column:
    """Array of required weather keys that are absent (JSON null counts as present)."""
    checks = [("current_weather", k) for k in CURRENT_WEATHER_KEYS] + [("hourly", h) for h, _ in HOURLY_FIELDS]
    names = [
        F.when(~_present(v, f"$.{parent}.{key}"), F.lit(f"{parent}.{key}")) for parent, key in checks
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def weather_verdict(v: Column) -> tuple[Column, Column]:
    missing = weather_missing_keys(v)
    accepted = v.isNotNull() & (F.size(missing) == 0)
    reason = (
        F.when(v.isNull(), F.lit("weather body is not valid JSON"))
        .when(~accepted, F.concat(F.lit("weather body lacks "), F.array_join(missing, ", ")))
    )
    return accepted, reason


def with_verdicts(deliveries: DataFrame) -> DataFrame:
    """Adds the parsed body ``_v``, ``accepted`` and ``reason`` to landed or deduplicated rows."""
    # Exploding keeps Spark from parsing again in every later filter and projection that uses the value.
    parsed = deliveries.select("*", F.explode_outer(parsed_body(F.col("body"))).alias("_v"))
    v, body, provider = F.col("_v"), F.col("body"), F.col("provider")
    air_ok, air_reason = air_verdict(v, body)
    met_ok, met_reason = weather_verdict(v)
    accepted = (
        F.when(provider == F.lit(AIR), air_ok).when(provider == F.lit(WEATHER), met_ok).otherwise(F.lit(False))
    )
    reason = (
        F.when(provider == F.lit(AIR), air_reason)
        .when(provider == F.lit(WEATHER), met_reason)
        .otherwise(F.concat(F.lit("unknown provider: "), F.coalesce(provider, F.lit("null"))))
    )
    return parsed.withColumn("accepted", accepted).withColumn("reason", reason)


def air_record(v: Column, city: Column) -> Column:
    """The 17-field air-quality record of an accepted response."""
    empty = F.array().cast(FORECAST_TYPE)
    fields = [
        F.lit(AIR).alias("source"),
        F.coalesce(body_value(v, "$.data.city.name", "string"), city).alias("station"),
        number_from_text(body_value(v, "$.data.aqi", "string")).alias("aqi"),
        body_value(v, "$.data.dominentpol", "string").alias("dominant_pollutant"),
    ]
    fields += [number_from_text(body_value(v, f"$.data.iaqi.{code}.v", "string")).alias(name) for code, name in IAQI_FIELDS]
    fields += [
        F.coalesce(body_value(v, f"$.data.forecast.daily.{kind}", FORECAST_TYPE.simpleString()), empty).alias(
            f"forecast_{kind}"
        )
        for kind in ("pm25", "o3", "uvi")
    ]
    return F.struct(*fields)


# The hourly block as one typed struct. Its 13 long numeric series are read by the
# JSON reader straight into typed arrays, which is several times faster than
# casting each element out of the VARIANT value.
HOURLY_TYPE = "struct<" + ", ".join(f"{src}: array<double>" for src, _ in HOURLY_FIELDS) + ">"


def hourly_block(body: Column) -> Column:
    return F.from_json(body, f"struct<hourly: {HOURLY_TYPE}>").getField("hourly")


def hour_index(v: Column, fetched_at: Column, hourly: Column) -> Column:
    """min(fetch hour in the payload's own zone, length of the temperature series - 1), 0-based."""
    offset = F.coalesce(body_value(v, "$.utc_offset_seconds", "bigint"), F.lit(0).cast("bigint"))
    return F.least(utc_hour(fetched_at, offset), F.size(hourly["temperature_2m"]) - F.lit(1)).cast("long")


def hourly_values(hourly: Column, idx: Column) -> list[Column]:
    return [F.get(hourly[src], idx).alias(name) for src, name in HOURLY_FIELDS]


def day_slices(hourly: Column) -> list[Column]:
    return [F.slice(hourly[src], 1, DAY_HOURS).alias(name) for src, name in DAY_SLICE_FIELDS]


def daily_json(v: Column) -> Column:
    daily = body_value(v, "$.daily")
    return F.when(daily.isNotNull() & ~F.is_variant_null(daily), F.to_json(daily))


def weather_record(v: Column, hourly: Column, idx: Column) -> Column:
    """The 22-field weather record of an accepted response."""
    fields = [
        F.lit(WEATHER).alias("source"),
        body_value(v, "$.current_weather.temperature", "double").alias("current_temp_c"),
        body_value(v, "$.current_weather.windspeed", "double").alias("current_wind_kmh"),
        body_value(v, "$.current_weather.winddirection", "double").alias("current_wind_dir"),
        body_value(v, "$.current_weather.weathercode", "bigint").alias("weathercode"),
    ]
    fields += hourly_values(hourly, idx)
    fields += day_slices(hourly)
    fields.append(daily_json(v).alias("daily"))
    return F.struct(*fields)


def air_records(verdicts: DataFrame) -> DataFrame:
    """(city, fetched_at_utc, aqicn) for accepted air-quality responses."""
    ok = verdicts.filter((F.col("provider") == F.lit(AIR)) & F.col("accepted"))
    return ok.select(*POLL_KEY, air_record(F.col("_v"), F.col("city")).alias("aqicn"))


def weather_records(verdicts: DataFrame) -> DataFrame:
    """(city, fetched_at_utc, hour_index, openmeteo) for accepted weather responses."""
    ok = verdicts.filter((F.col("provider") == F.lit(WEATHER)) & F.col("accepted"))
    with_hourly = ok.select(*POLL_KEY, "_v", hourly_block(F.col("body")).alias("_hourly"))
    with_idx = with_hourly.withColumn(
        "hour_index", hour_index(F.col("_v"), F.col("fetched_at_utc"), F.col("_hourly"))
    )
    return with_idx.select(
        *POLL_KEY,
        "hour_index",
        weather_record(F.col("_v"), F.col("_hourly"), F.col("hour_index")).alias("openmeteo"),
    )


def rejects(verdicts: DataFrame) -> DataFrame:
    """Quarantine rows: every delivery that is not accepted, with its reason and body."""
    return verdicts.filter(~F.col("accepted")).select(
        *POLL_KEY, "provider", "reason", "body"
    )
