"""Surrogate keys derived from record text, stable across runs and partitionings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.calendar import minute_key

_INT_MIN = -2147483648


def date_key(ts: Column) -> Column:
    """Minute-level key `yyyyMMddHHmm` of a timestamp; NULL for NULL."""
    return minute_key(ts)


def location_key(*parts: Column) -> Column:
    """Non-negative 32-bit key of the parts joined by '_' (NULL parts left out).

    Absolute value of Spark's Murmur3 hash; the one value whose absolute value
    does not fit (the smallest int) maps to 0. Distinct texts may collide.
    """
    h = F.hash(F.concat_ws("_", *parts))
    return F.when(h == F.lit(_INT_MIN), F.lit(0)).otherwise(F.abs(h))

