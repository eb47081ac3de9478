"""Weather value selection and comfort indices.

Current readings win over hourly values unless they are null or exactly 0, in
which case the hourly value is taken as it is. Wind direction prefers the hourly
value instead. No default values are filled in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.numeric import array_pop_variance, has_null_element, rnd


def prefer_nonzero(primary: Column, fallback: Column) -> Column:
    """``primary`` unless it is null or 0, else ``fallback`` as it is."""
    return F.when(primary.isNull() | (primary == F.lit(0.0)), fallback).otherwise(primary)


def weather_select(r: dict[str, Column]) -> dict[str, Column]:
    """Weather columns of the feature table from a weather record's fields."""
    return {
        "temp_c": prefer_nonzero(r["current_temp_c"], r["hourly_temp_c"]),
        "humidity_pct": r["hourly_humidity"],
        "windspeed_kmh": prefer_nonzero(r["current_wind_kmh"], r["windspeed_kmh"]),
        "winddir_deg": prefer_nonzero(r["winddir_deg"], r["current_wind_dir"]),
        "windgusts_kmh": r["windgusts_kmh"],
        "pressure_hpa": r["pressure_hpa"],
        "uv_index": r["uv_index"],
        "dew_point_c": r["dewpoint_c"],
        "cloudcover_pct": r["cloudcover_pct"],
        "visibility_m": r["visibility_m"],
        "precipitation_mm": r["precipitation_mm"],
        "rain_mm": r["rain_mm"],
        "weathercode": r["weathercode"],
    }


def heat_index_c(temp_c: Column, humidity_pct: Column) -> Column:
    """Rothfusz regression in Celsius, without adjustments; only above 27 degrees C."""
    t = temp_c * F.lit(9.0 / 5.0) + F.lit(32.0)
    rh = humidity_pct
    hi = (
        F.lit(-42.379)
        + F.lit(2.04901523) * t
        + F.lit(10.14333127) * rh
        - F.lit(0.22475541) * t * rh
        - F.lit(0.00683783) * t * t
        - F.lit(0.05481717) * rh * rh
        + F.lit(0.00122874) * t * t * rh
        + F.lit(0.00085282) * t * rh * rh
        - F.lit(0.00000199) * t * t * rh * rh
    )
    return F.when((temp_c > F.lit(27.0)) & rh.isNotNull(), rnd((hi - F.lit(32.0)) * F.lit(5.0 / 9.0), 2))


def wind_chill_c(temp_c: Column, wind_kmh: Column) -> Column:
    """Wind chill in Celsius when colder than 10 degrees C and windier than 4.8 km/h."""
    w16 = F.pow(wind_kmh, F.lit(0.16))
    wc = F.lit(13.12) + F.lit(0.6215) * temp_c - F.lit(11.37) * w16 + F.lit(0.3965) * temp_c * w16
    return F.when((temp_c < F.lit(10.0)) & (wind_kmh > F.lit(4.8)), rnd(wc, 2))


def apparent_temp_delta(apparent_temp_c: Column, temp_c: Column) -> Column:
    return rnd(apparent_temp_c - temp_c, 2)


def diurnal_stats(hourly_temps: Column, hourly_winds: Column) -> dict[str, Column]:
    """Range and population variance of the 24-hour series; null below 2 values or with a null value."""
    def usable(arr: Column) -> Column:
        return arr.isNotNull() & (F.size(arr) >= 2) & ~has_null_element(arr)

    return {
        "temp_range_c": F.when(
            usable(hourly_temps), rnd(F.array_max(hourly_temps) - F.array_min(hourly_temps), 2)
        ),
        "temp_variance": F.when(usable(hourly_temps), rnd(array_pop_variance(hourly_temps), 4)),
        "wind_variance": F.when(usable(hourly_winds), rnd(array_pop_variance(hourly_winds), 4)),
    }
