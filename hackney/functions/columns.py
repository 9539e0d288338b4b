"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
NULL_TOKEN = "_null_"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_timestamp(c: str | Column) -> Column:
    """Epoch microseconds to a zoneless timestamp, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", col(c).cast("bigint"), ts(EPOCH_TEXT))


def timestamp_to_micros(c: str | Column) -> Column:
    """Zoneless timestamp to epoch microseconds."""
    return F.unix_micros(col(c).cast("timestamp"))


def round_half_away(x: Column) -> Column:
    """Round a double to a whole number, halves away from zero, in plain arithmetic."""
    return F.signum(x) * F.floor(F.abs(x) + F.lit(0.5))


def round_to_int(c: str | Column) -> Column:
    """Round half away from zero, then narrow to int (NULL when out of range)."""
    return round_half_away(col(c).cast("double")).try_cast("int")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Number of second boundaries crossed from ``start`` to ``end``.

    Both ends are cut to the second first, so 00:00.9 to 01:00.1 counts 60.
    """
    return F.unix_seconds(col(end).cast("timestamp")) - F.unix_seconds(col(start).cast("timestamp"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(col(c)), "month")


def file_month(source_file: str | Column) -> Column:
    """The month named in a monthly file name (``...YYYY-MM.parquet``) as a DATE.

    Every raw record is asked for it, so the name is cut and not searched by a pattern. Only text
    that the date gives back unchanged is a month.
    """
    day = F.concat(F.substring(col(source_file), -len("YYYY-MM.parquet"), len("YYYY-MM")), F.lit("-01"))
    month = day.try_cast("date")
    return F.when(col(source_file).endswith(".parquet") & (month.cast("string") == day), month)


def money(c: str | Column) -> Column:
    """Round half-up to cents as decimal(10,2)."""
    return F.round(col(c).cast("double"), 2).try_cast("decimal(10,2)")


def scaled_int(c: str | Column, scale: float = 1e8) -> Column:
    """A number as an integer at a fixed number of decimals, for stable rendering."""
    return round_half_away(col(c).cast("double") * F.lit(scale)).try_cast("bigint")


def key_part(c: str | Column) -> Column:
    """Render one key column as text, NULL as a sentinel."""
    return F.coalesce(col(c).cast("string"), F.lit(NULL_TOKEN))


def surrogate_key(parts: list[Column]) -> Column:
    """32 lowercase hex characters from the ordered, rendered key parts."""
    return F.md5(F.concat_ws("-", *[key_part(p) for p in parts]))


def point_longitude(c: str | Column) -> Column:
    """Longitude from a ``Point(LON LAT)`` literal (longitude comes first)."""
    return F.regexp_extract(col(c), r"Point\(\s*(\S+)\s+(\S+)\s*\)", 1).try_cast("double")


def point_latitude(c: str | Column) -> Column:
    """Latitude from a ``Point(LON LAT)`` literal."""
    return F.regexp_extract(col(c), r"Point\(\s*(\S+)\s+(\S+)\s*\)", 2).try_cast("double")


def moment(as_of: str | None) -> Column:
    """A fixed time, or the time at which the query runs."""
    return ts(as_of) if as_of else F.localtimestamp()


def parse_whole_json(text: Column) -> Column:
    """The text as a variant if all of it is one JSON value, else NULL.

    The parser ignores what follows a value. So the text is parsed as the first of two
    items of a list; the second is a hash of the text, which no text can hold itself. Only
    if both are there, and nothing else, did the value end where the text does.
    """
    mark = F.xxhash64(text).cast("string")
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    return F.transform(F.array(items), lambda found: F.when(
        (F.size(found) == 2) & F.try_variant_get(F.get(found, F.lit(1)), "$", "string").eqNullSafe(mark),
        F.get(found, F.lit(0))))[0]


def ts(value: str) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")
