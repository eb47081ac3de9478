"""History features from an array of earlier index values.

``h`` holds the non-null index values among a city's previous 48 readings,
oldest first. Offsets count readings, not hours, and the current reading is
never part of ``h``. An output is null until ``h`` is long enough.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.numeric import array_mean, array_pop_variance, rnd

HISTORY_LENGTH = 48
LAGS = [1, 3, 6, 24]
MEANS = [3, 6, 24]


def last(h: Column, k: int) -> Column:
    """The k-th element from the end of h (1 = newest), null when h is shorter."""
    return F.try_element_at(h, F.lit(-k))


def tail(h: Column, k: int) -> Column:
    return F.slice(h, -k, k)


def history_features(h: Column) -> dict[str, Column]:
    n = F.size(h)
    out: dict[str, Column] = {}
    for k in LAGS:
        out[f"aqi_lag_{k}h"] = F.when(n >= k, last(h, k))
    means = {k: F.when(n >= k, rnd(array_mean(tail(h, k)), 2)) for k in MEANS}
    out["aqi_rolling_3h_mean"] = means[3]
    out["aqi_rolling_3h_std"] = F.when(n >= 3, rnd(F.sqrt(array_pop_variance(tail(h, 3))), 2))
    out["aqi_rolling_6h_mean"] = means[6]
    out["aqi_rolling_24h_mean"] = means[24]
    out["aqi_rolling_24h_max"] = F.when(n >= 24, rnd(F.array_max(tail(h, 24)), 2))
    out["aqi_change_rate_1h"] = F.when(n >= 2, rnd(last(h, 1) - last(h, 2), 4))
    out["aqi_change_rate_6h"] = F.when(n >= 6, rnd((last(h, 1) - last(h, 6)) / F.lit(6.0), 4))
    out["aqi_change_rate_24h"] = F.when(n >= 24, rnd((last(h, 1) - last(h, 24)) / F.lit(24.0), 4))
    return out
