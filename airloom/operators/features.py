"""The feature table: 68 typed columns per reading, in a declared order.

Scalar features are Column expressions over a snapshot's two records; history
features come from one array per reading built by a skew-safe window
(:func:`airloom.operators.sequence.with_previous`). Readings are checkpointed
once before the window, so each payload is parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir
from airloom.functions.calendar import time_features
from airloom.functions.history import HISTORY_LENGTH, history_features
from airloom.functions.pollution import aqi_category_label, aqi_category_ordinal, pollution_indices
from airloom.functions.targets import target_current, target_forecast, target_trend
from airloom.functions.weather import apparent_temp_delta, diurnal_stats, heat_index_c, weather_select, wind_chill_c
from airloom.operators.sequence import with_previous
from airloom.schemas import (
    FEATURE_COLUMNS,
    FEATURE_TYPES,
    HOURLY_FIELDS,
    KEY_COLUMNS,
    NUMERIC_FEATURES,
    PARTITION_COLUMN,
)
from airloom.functions.numeric import utc_date

_WEATHER_INPUTS = ["current_temp_c", "current_wind_kmh", "current_wind_dir", "weathercode"] + [
    name for _, name in HOURLY_FIELDS
]


def readings(snapshots: DataFrame) -> DataFrame:
    """Snapshots keyed as readings: ``timestamp`` is the fetch time."""
    return snapshots.withColumnRenamed("fetched_at_utc", "timestamp")


def weather_columns(met: str = "openmeteo") -> dict[str, Column]:
    rec = {name: F.col(f"{met}.{name}") for name in _WEATHER_INPUTS}
    out = weather_select(rec)
    out["heat_index_c"] = heat_index_c(out["temp_c"], out["humidity_pct"])
    out["wind_chill_c"] = wind_chill_c(out["temp_c"], out["windspeed_kmh"])
    out["apparent_temp_delta"] = apparent_temp_delta(rec["apparent_temp_c"], out["temp_c"])
    return out


def pollutant_columns(air: str = "aqicn") -> dict[str, Column]:
    aqi = F.col(f"{air}.aqi")
    out = {"aqi": aqi, "dominant_poll": F.col(f"{air}.dominant_pollutant")}
    for name in ["pm25_iaqi", "pm10_iaqi", "no2_iaqi", "o3_iaqi", "co_iaqi", "so2_iaqi"]:
        out[name] = F.col(f"{air}.{name}")
    out["aqi_cat_ordinal"] = aqi_category_ordinal(aqi)
    out["aqi_cat_label"] = aqi_category_label(aqi)
    return out


def derived_columns(air: str = "aqicn", met: str = "openmeteo") -> dict[str, Column]:
    out = pollution_indices(
        pm25=F.col(f"{air}.pm25_iaqi"),
        aqi=F.col(f"{air}.aqi"),
        o3=F.col(f"{air}.o3_iaqi"),
        uv=F.col(f"{met}.uv_index"),
        humidity=F.col(f"{met}.hourly_humidity"),
        wind=F.col(f"{met}.current_wind_kmh"),
    )
    out.update(diurnal_stats(F.col(f"{met}.hourly_temps"), F.col(f"{met}.hourly_winds")))
    return out


def target_columns(air: str = "aqicn") -> dict[str, Column]:
    out = target_current(F.col(f"{air}.aqi"))
    out.update(target_forecast(F.col(f"{air}.forecast_pm25")))
    out["target_trend_direction"] = target_trend(F.col(f"{air}.forecast_pm25"), F.col(f"{air}.pm25_iaqi"))
    return out


def scalar_columns() -> dict[str, Column]:
    """Every feature column that needs only the reading itself."""
    cols: dict[str, Column] = {}
    cols.update(time_features(F.col("timestamp")))
    cols.update(weather_columns())
    cols.update(pollutant_columns())
    cols.update(derived_columns())
    cols.update(target_columns())
    return cols


def with_aqi_history(readings_df: DataFrame, chunk_seconds: int) -> DataFrame:
    """Adds ``aqi_history``: non-null aqi of the city's previous 48 readings, oldest first.

    The 48 rows are taken first and the nulls dropped after, so a run of null
    readings shortens the history instead of reaching further back.
    """
    with_aqi = readings_df.withColumn("_aqi", F.col("aqicn.aqi"))
    prev = with_previous(with_aqi, "city", "timestamp", HISTORY_LENGTH, ["_aqi"], "_prev", chunk_seconds)
    values = F.transform(F.filter(F.col("_prev"), lambda e: e["_aqi"].isNotNull()), lambda e: e["_aqi"])
    return prev.withColumn("aqi_history", values).drop("_prev", "_aqi")


def rows_with_history(readings_df: DataFrame, *extra: str) -> DataFrame:
    """The 68 typed columns of readings that carry their ``aqi_history``, and some columns more."""
    cols = scalar_columns()
    cols.update(history_features(F.col("aqi_history")))
    cols["timestamp"] = F.col("timestamp")
    cols["city"] = F.col("city")
    return readings_df.select(*[cols[n].cast(FEATURE_TYPES[n]).alias(n) for n in FEATURE_COLUMNS], *extra)


def feature_rows(readings_df: DataFrame, chunk_seconds: int, materialize: bool = True) -> DataFrame:
    """The 68-column feature table, typed as declared, from snapshot readings.

    The history window reads the readings twice (chunk tails and the rows
    themselves), so by default the readings are first checkpointed to the shared
    checkpoint folder: payloads are parsed once and the lineage is cut.
    """
    if materialize:
        ensure_checkpoint_dir(readings_df.sparkSession)
        readings_df = readings_df.checkpoint()
    return rows_with_history(with_aqi_history(readings_df, chunk_seconds))


def with_partition_date(features: DataFrame) -> DataFrame:
    return features.withColumn(PARTITION_COLUMN, utc_date(F.col("timestamp")))


def as_value_map(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Key, text columns and a map of the 64 numeric features as double (null entries kept)."""
    values = F.map_from_arrays(
        F.array(*[F.lit(n) for n in NUMERIC_FEATURES]),
        F.array(*[F.col(n).cast("double") for n in NUMERIC_FEATURES]),
    )
    return features.select(
        *KEY_COLUMNS, "dominant_poll", "aqi_cat_label", values.alias("values"), *(extra or [])
    )
