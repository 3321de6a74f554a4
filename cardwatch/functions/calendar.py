"""Calendar parts of a transaction timestamp (evaluated in the session time zone, UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_parts(ts: Column) -> dict[str, Column]:
    """Year, Month, Day, Hour and Minute columns of a timestamp."""
    return {
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Day": F.dayofmonth(ts),
        "Hour": F.hour(ts),
        "Minute": F.minute(ts),
    }


def weekday(ts: Column) -> Column:
    """Day of week numbered Sunday 1, Monday 2, ..., Saturday 7."""
    return F.dayofweek(ts)


def minute_key(ts: Column) -> Column:
    """Minute-level date key, `yyyyMMddHHmm`."""
    return F.date_format(ts, "yyyyMMddHHmm")
