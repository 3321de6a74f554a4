"""Parsing of the text-encoded fields of a transaction.

`Device Information` is a Python dict literal with single quotes, read with
regular expressions. Three jobs read it with different patterns (profiles);
each profile is kept so that every job's output can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern for the device type.
DEVICE_TYPE_PATTERN = r"'device_type': '([^']+)'"

# Patterns per profile for the `os` and `browser` columns.
DEVICE_PROFILES = {
    "staging": {"os": r"'os': '([^/]+)", "browser": r"'browser': '\(?([a-zA-Z]+)"},
    "training": {"os": r"'browser': '\(?([a-zA-Z]+)", "browser": r"'os': '([^/]+)"},
    "scoring": {"os": r"'browser': '([^/]+)'", "browser": r"'os': '\(?([a-zA-Z]+)"},
}

# Profiles where no match gives NULL rather than ''.
NULL_WHEN_UNMATCHED = {"training"}


def _extract(c: Column, pattern: str, null_when_unmatched: bool) -> Column:
    value = F.regexp_extract(c, pattern, 1)
    if null_when_unmatched:
        return F.when(c.rlike(pattern), value)
    return value


def device_type(c: Column) -> Column:
    """Group 1 of the device-type pattern; '' when absent, NULL for NULL text."""
    return F.regexp_extract(c, DEVICE_TYPE_PATTERN, 1)


def device_field(c: Column, field: str, profile: str = "staging") -> Column:
    """`os` or `browser` of the device text under a parsing profile."""
    pattern = DEVICE_PROFILES[profile][field]
    return _extract(c, pattern, profile in NULL_WHEN_UNMATCHED)


def first_quoted(c: Column) -> Column:
    """First single-quoted item of list text: `['High']` gives `High`.

    The text after the first single quote up to the next one (or the end);
    text without a single quote gives NULL.
    """
    return F.get(F.split(c, "'"), 1)


def has_quoted_item(c: Column) -> Column:
    return first_quoted(c).isNotNull()


def is_blank(c: Column) -> Column:
    """Not NULL, and empty or only white space."""
    return c.isNotNull() & c.rlike(r"^\s*$")
