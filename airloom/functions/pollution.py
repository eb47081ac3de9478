"""Air-quality category and pollution indices.

The category follows the six US AQI bands on the index truncated toward zero;
anything outside 0-300 (negative or very high) is Hazardous, null or NaN is Unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.numeric import rnd

# (ordinal, label, lowest truncated index, highest truncated index) of the AQI bands.
AQI_BANDS = [
    (0, "Good", 0, 50),
    (1, "Moderate", 51, 100),
    (2, "Unhealthy for Sensitive Groups", 101, 150),
    (3, "Unhealthy", 151, 200),
    (4, "Very Unhealthy", 201, 300),
]
HAZARDOUS = (5, "Hazardous")
UNKNOWN = (-1, "Unknown")


def _band_condition(aqi: Column, low: int, high: int) -> Column:
    # trunc(aqi) in [low, high]  <=>  low - 1 < aqi < high + 1  (for low == 0: -1 < aqi)
    lower = aqi > F.lit(float(low - 1)) if low == 0 else aqi >= F.lit(float(low))
    return lower & (aqi < F.lit(float(high + 1)))


def aqi_category_ordinal(aqi: Column) -> Column:
    expr = F.when(aqi.isNull() | F.isnan(aqi), F.lit(UNKNOWN[0]))
    for ordinal, _, low, high in AQI_BANDS:
        expr = expr.when(_band_condition(aqi, low, high), F.lit(ordinal))
    return expr.otherwise(F.lit(HAZARDOUS[0])).cast("long")


def aqi_category_label(aqi: Column) -> Column:
    expr = F.when(aqi.isNull() | F.isnan(aqi), F.lit(UNKNOWN[1]))
    for _, label, low, high in AQI_BANDS:
        expr = expr.when(_band_condition(aqi, low, high), F.lit(label))
    return expr.otherwise(F.lit(HAZARDOUS[1]))


def pollution_indices(
    pm25: Column, aqi: Column, o3: Column, uv: Column, humidity: Column, wind: Column
) -> dict[str, Column]:
    """Interaction indices. Null pm25, aqi, o3 and uv count as 0; null humidity or wind gives null."""
    pm25_ = F.coalesce(pm25, F.lit(0.0))
    aqi_ = F.coalesce(aqi, F.lit(0.0))
    o3_ = F.coalesce(o3, F.lit(0.0))
    uv_ = F.coalesce(uv, F.lit(0.0))
    accumulation = pm25_ * (F.lit(1.0) + humidity / F.lit(100.0)) / F.greatest(wind, F.lit(0.1))
    return {
        "pollution_accumulation_idx": F.when(humidity.isNotNull() & wind.isNotNull(), rnd(accumulation, 4)),
        "ventilation_idx": F.when(wind.isNotNull(), rnd(wind / F.greatest(aqi_, F.lit(1.0)) * F.lit(100.0), 4)),
        "humidity_pm25_interaction": F.when(humidity.isNotNull(), rnd(humidity * pm25_ / F.lit(100.0), 4)),
        "uv_o3_interaction": rnd(uv_ * o3_, 4),
    }
