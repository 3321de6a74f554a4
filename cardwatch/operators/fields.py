"""Per-record derived fields of decoded feed records, each a single projection
keyed by the record's topic coordinates (feed_partition, feed_offset)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.functions import calendar, casts, keys, text
from cardwatch.operators.cleaning import flag_to_int

KEY = ["feed_partition", "feed_offset"]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _ts() -> Column:
    return casts.to_timestamp(_c(schema.TIMESTAMP_SOURCE))


def parse_device_info(decoded: DataFrame) -> DataFrame:
    """Device type, and `os`/`browser` under each of the three parsing profiles."""
    d = _c("Device Information")
    cols = [text.device_type(d).alias("device_type")]
    for profile in ("staging", "training", "scoring"):
        for field in ("os", "browser"):
            cols.append(text.device_field(d, field, profile).alias(f"{profile}_{field}"))
    return decoded.select(*KEY, *cols)


def unwrap_list_text(decoded: DataFrame) -> DataFrame:
    """First quoted item of Income Bracket and Transaction Status."""
    return decoded.select(
        *KEY,
        text.first_quoted(_c("Income Bracket")).alias("income_bracket"),
        text.first_quoted(_c("Transaction Status")).alias("transaction_status"),
    )


def calendar_fields(decoded: DataFrame) -> DataFrame:
    """Full timestamp and day of week (Sunday 1) of each record."""
    ts = _ts()
    return decoded.select(*KEY, ts.alias("Full_date"), calendar.weekday(ts).alias("weekday"))


def flags_to_int(decoded: DataFrame) -> DataFrame:
    """Fraud and recurring flags as 1/0, anything but true counting as 0."""
    return decoded.select(
        *KEY,
        flag_to_int(casts.to_boolean(_c("Fraud Flag"))).alias("fraud_flag"),
        flag_to_int(casts.to_boolean(_c("Recurring Transaction Flag"))).alias("recurring_flag"),
    )


def derive_date_key(decoded: DataFrame) -> DataFrame:
    """The record's own Date_ID next to the key derived from its timestamp."""
    return decoded.select(*KEY, _c("Date_ID").alias("given_date_id"), keys.date_key(_ts()).alias("date_key"))


def derive_location_key(decoded: DataFrame) -> DataFrame:
    """Non-negative location key from Customer ID, Address, City and Country."""
    parts = [_c("Customer ID"), _c("Address"), _c("City"), _c("Country")]
    return decoded.select(*KEY, keys.location_key(*parts).alias("location_key"))

