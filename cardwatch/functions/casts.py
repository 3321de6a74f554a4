"""Lenient casts from source text to typed columns.

Source cells are text. Bad text becomes NULL instead of failing the job, whatever
the session's ANSI setting, and integers written with a fractional part (`17.0`)
keep their integer part, the way a non-ANSI Spark cast treats them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch import schema

# An integer, optionally followed by a fractional part that is dropped.
_INTEGRAL_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Text to double; `nan` gives NaN, empty or malformed text gives NULL."""
    return _col(c).try_cast("double")


def to_int(c: Column | str, type_name: str = "int") -> Column:
    """Text to a whole number, truncating a fractional part; `1e2` and overflow give NULL."""
    # No match extracts '', which try_cast turns into NULL.
    return F.regexp_extract(_col(c), _INTEGRAL_TEXT, 1).try_cast(type_name)


def to_long(c: Column | str) -> Column:
    return to_int(c, "bigint")


def to_boolean(c: Column | str) -> Column:
    """true/false/t/f/yes/no/y/n/1/0 in any case; anything else gives NULL."""
    return _col(c).try_cast("boolean")


def to_date(c: Column | str) -> Column:
    """`yyyy-MM-dd` text to a date; other layouts give NULL."""
    return _col(c).try_cast("date")


def to_timestamp(c: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` or ISO `T` text to a timestamp in the session time zone (UTC)."""
    return _col(c).try_cast("timestamp")


CASTS = {
    "double": to_double,
    "int": to_int,
    "long": to_long,
    "boolean": to_boolean,
    "date": to_date,
    "timestamp": to_timestamp,
}


def cast_rule(column: str):
    """The cast function a cleaned column uses, or None when it stays text."""
    kind = schema.cast_kind(column)
    return CASTS[kind] if kind else None


def is_missing_number(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def number_or_null(c: Column | str) -> Column:
    """NaN turned into NULL, so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
