"""Training targets from the current reading and the provider's PM2.5 forecast.

Forecast "day 1" is list position 0 whatever its date, as the provider orders it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.pollution import aqi_category_ordinal

TREND_THRESHOLD = 5.0


def target_current(aqi: Column) -> dict[str, Column]:
    current = F.coalesce(aqi, F.lit(0.0))
    return {
        "target_aqi_current": current,
        "target_aqi_cat_current": aqi_category_ordinal(current),
    }


def _forecast_avg(forecast: Column, position: int) -> Column:
    return F.get(forecast, position).getField("avg")


def target_forecast(forecast_pm25: Column) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for day in (1, 2):
        avg = _forecast_avg(forecast_pm25, day - 1)
        out[f"target_pm25_day{day}_avg"] = avg
        out[f"target_aqi_cat_day{day}"] = F.when(
            avg.isNotNull() & (avg != F.lit(0.0)), aqi_category_ordinal(avg)
        ).cast("long")
    return out


def target_trend(forecast_pm25: Column, pm25: Column) -> Column:
    avg = _forecast_avg(forecast_pm25, 0)
    d = avg - F.coalesce(pm25, F.lit(0.0))
    return (
        F.when(avg.isNull(), F.lit(None))
        .when(d > F.lit(TREND_THRESHOLD), F.lit(1))
        .when(d < F.lit(-TREND_THRESHOLD), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("long")
    )
