"""Legacy daily feature CSV backups, stored one text line per row.

Each file is read by its own header: a line's fields are matched to the header
names by position and then to the feature table's columns by name, so files with
different layouts line up. Lines whose field count differs from the header are
set aside as ragged instead of being misaligned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.config import ensure_checkpoint_dir
from airloom.functions.numeric import number_from_text
from airloom.schemas import FEATURE_COLUMNS, FEATURE_TYPES, KEY_COLUMNS

# Split on commas that are outside double quotes (standard CSV quoting).
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_TEXT_COLUMNS = ["city", "dominant_poll", "aqi_cat_label"]


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - F.lit(2)), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed and doubled quotes undone."""
    quoted = F.transform(F.split(line, _CSV_SPLIT, -1), _unquote)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Copies of a (file_name, line_no) are one line."""
    return lines.dropDuplicates(["file_name", "line_no"])


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header width and, for each feature column, its 1-based position (0 = absent)."""
    h = lines.filter(F.col("line_no") == 1).withColumn("_names", csv_fields(F.col("line")))
    positions = F.array(*[F.array_position(F.col("_names"), F.lit(n)).cast("int") for n in FEATURE_COLUMNS])
    return h.select("file_name", F.size("_names").alias("_width"), positions.alias("_pos"))


def parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, ragged): rows as (file_name, line_no, fields, values), the 68 texts by name and in order.

    Lines are parsed once and kept in the checkpoint folder for both results.

    Ragged lines, and data lines of a file without a header line, carry a reason.
    """
    lines = distinct_lines(lines)
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    data = data.withColumn("_fields", csv_fields(F.col("line")))
    ensure_checkpoint_dir(lines.sparkSession)
    ok = F.col("_width").isNotNull() & (F.size("_fields") == F.col("_width"))
    found = F.transform("_pos", lambda p: F.when(p > 0, F.get(F.col("_fields"), p - 1)))
    values = F.when(ok, F.transform(found, lambda v: F.when(v != F.lit(""), v)))
    joined = data.join(headers(lines), "file_name", "left").withColumn("_values", values)
    joined = joined.select("file_name", "line_no", "line", "_width", F.size("_fields").alias("_size"), "_values").checkpoint()
    ok = F.col("_values").isNotNull()
    fields = F.map_from_arrays(F.array(*[F.lit(n) for n in FEATURE_COLUMNS]), F.col("_values"))
    rows = joined.filter(ok).select("file_name", "line_no", fields.alias("fields"), F.col("_values").alias("values"))
    reason = F.when(F.col("_width").isNull(), F.lit("file has no header line")).otherwise(
        F.format_string("line has %d fields, header has %d", F.col("_size"), F.col("_width"))
    )
    ragged = joined.filter(~ok).select("file_name", "line_no", "line", reason.alias("reason"))
    return rows, ragged


#: A full date and time with an offset; casts alone would also take "2024" or "T10:00".
_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"


def coerce(rows: DataFrame) -> DataFrame:
    """Typed feature columns from the texts: timestamps as UTC instants, numbers parsed.

    Text that is not a number, or not a full time with its offset, becomes null;
    integer columns take only whole numbers.
    """
    parsed = rows.select("file_name", "line_no", "values", F.transform("values", number_from_text).alias("numbers"))
    cols = []
    for at, name in enumerate(FEATURE_COLUMNS):
        text, number = F.get("values", F.lit(at)), F.get("numbers", F.lit(at))
        if name == "timestamp":
            value = F.when(text.rlike(_INSTANT), F.try_to_timestamp(text))
        elif name in _TEXT_COLUMNS:
            value = text
        elif isinstance(FEATURE_TYPES[name], T.LongType):
            value = F.when((number == F.floor(number)) & (F.abs(number) < F.lit(9.2e18)), number.cast("long"))
        else:
            value = number
        cols.append(value.alias(name))
    return parsed.select("file_name", "line_no", *cols)


def latest_per_key(typed: DataFrame) -> DataFrame:
    """One row per (timestamp, city): the greatest (file_name, line_no) wins."""
    keyed = typed.filter(F.col("timestamp").isNotNull() & F.col("city").isNotNull())
    order = F.struct("file_name", "line_no")
    best = F.max_by(F.struct(*[c for c in typed.columns]), order)
    return keyed.groupBy(*KEY_COLUMNS).agg(best.alias("_r")).select("_r.*")
