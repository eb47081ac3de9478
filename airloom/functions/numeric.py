"""Numeric helpers shared by every feature: rounding, array statistics, UTC time parts.

All helpers are Column -> Column and stay inside Spark's built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def rnd(col: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals and normalise -0.0 to 0.0."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def array_mean(arr: Column) -> Column:
    """Mean of a double array; null for an empty array."""
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def array_pop_variance(arr: Column) -> Column:
    """Population variance (divide by the count) in two passes: mean, then squared deviations."""
    n = F.size(arr)
    mean = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / n
    ssd = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n > 0, ssd / n)


def has_null_element(arr: Column) -> Column:
    return F.exists(arr, lambda x: x.isNull())


def utc_wallclock(ts: Column) -> Column:
    """The instant as a TIMESTAMP_NTZ wall clock in UTC, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column, offset_seconds: Column | None = None) -> Column:
    """Hour of day of an instant in UTC, optionally shifted by a UTC offset in seconds."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    if offset_seconds is not None:
        secs = secs + offset_seconds
    return F.floor(F.pmod(secs, F.lit(86_400)) / F.lit(3_600)).cast("long")


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


#: Decimal notation; casts alone would also take suffixes such as "12d".
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number_from_text(text: Column) -> Column:
    """The number that a text writes out in full; null for any other text."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
