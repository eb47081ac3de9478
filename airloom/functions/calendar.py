"""Calendar features of a reading's fetch time, always in UTC.

Day of week counts Monday as 0. Cyclic encodings divide day of year by 365 in
leap years too, so day 366 wraps slightly past a full turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.numeric import rnd, utc_wallclock

PEAK_HOURS = [7, 8, 9, 17, 18, 19]


def calendar_parts(ts: Column) -> dict[str, Column]:
    wall = utc_wallclock(ts)
    return {
        "hour": F.hour(wall).cast("long"),
        "day_of_week": F.weekday(wall).cast("long"),
        "month": F.month(wall).cast("long"),
        "day_of_year": F.dayofyear(wall).cast("long"),
    }


def cyclic(value: Column, period: float, digits: int = 6) -> tuple[Column, Column]:
    """(sin, cos) of ``2 pi value / period``, rounded."""
    angle = F.lit(2.0 * math.pi) * value / F.lit(float(period))
    return rnd(F.sin(angle), digits), rnd(F.cos(angle), digits)


def cyclic_encoding(hour: Column, month: Column, day_of_year: Column) -> dict[str, Column]:
    hs, hc = cyclic(hour, 24)
    ms, mc = cyclic(month, 12)
    ds, dc = cyclic(day_of_year, 365)
    return {
        "hour_sin": hs,
        "hour_cos": hc,
        "month_sin": ms,
        "month_cos": mc,
        "doy_sin": ds,
        "doy_cos": dc,
    }


def dow_cyclic(day_of_week: Column) -> dict[str, Column]:
    s, c = cyclic(day_of_week, 7)
    return {"dow_sin": s, "dow_cos": c}


def time_flags(hour: Column, day_of_week: Column) -> dict[str, Column]:
    return {
        "is_weekend": (day_of_week >= 5).cast("long"),
        "is_peak_hour": hour.isin(PEAK_HOURS).cast("long"),
        "is_night": ((hour < 6) | (hour >= 22)).cast("long"),
    }


def season(month: Column) -> Column:
    """0 winter (Dec-Feb), 1 spring, 2 summer, 3 autumn; northern hemisphere."""
    return F.floor(F.pmod(month, F.lit(12)) / F.lit(3)).cast("long")


def time_features(ts: Column) -> dict[str, Column]:
    """All 14 time columns of the feature table, in table order."""
    parts = calendar_parts(ts)
    out = dict(parts)
    out.update(cyclic_encoding(parts["hour"], parts["month"], parts["day_of_year"]))
    out.update(time_flags(parts["hour"], parts["day_of_week"]))
    out["season"] = season(parts["month"])
    return out
