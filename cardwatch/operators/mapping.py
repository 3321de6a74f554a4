"""Mapping staging tables to warehouse names and types.

A mapping is a list of (staging column, warehouse column, type). Applying one
selects, renames and casts in a single projection and drops unlisted columns.
A missing source column fails before any data is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schema


class MissingSourceColumn(ValueError):
    """A mapping names a staging column the table does not have."""


def check_sources(df: DataFrame, mapping: list[tuple[str, str, str]], table: str = "") -> None:
    missing = [src for src, _, _ in mapping if src not in df.columns]
    if missing:
        where = f" in {table}" if table else ""
        raise MissingSourceColumn(f"missing source column(s){where}: {', '.join(missing)}")


def _convert(c: Column, source_type: T.DataType, target: str) -> Column:
    """Cast from the staging type. Text that is not a whole number gives NULL in an
    integer target; doubles narrow to the nearest float; other bad text gives NULL."""
    if isinstance(source_type, T.StringType) and target in ("bigint", "int"):
        return F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast(target)
    return c.try_cast(target)


def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, str]], table: str = "") -> DataFrame:
    check_sources(df, mapping, table)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        _convert(F.col(f"`{src}`"), types[src], target).alias(name)
        for src, name, target in mapping
    ])


def map_date(df: DataFrame) -> DataFrame:
    return apply_mapping(df, schema.DATE_MAPPING, "date_dimension")


def map_merchant(df: DataFrame) -> DataFrame:
    return apply_mapping(df, schema.MERCHANT_MAPPING, "merchant_dimension")


def map_location(df: DataFrame) -> DataFrame:
    return apply_mapping(df, schema.LOCATION_MAPPING, "location_dimension")


def map_customer(df: DataFrame) -> DataFrame:
    return apply_mapping(df, schema.CUSTOMER_MAPPING, "customer_dimension")


def map_fraud(df: DataFrame) -> DataFrame:
    return apply_mapping(df, schema.FRAUD_MAPPING, "fraud_dimension")


def map_fact(df: DataFrame) -> DataFrame:
    return apply_mapping(df, schema.FACT_MAPPING, "transaction_fact")


MAPPERS = {
    "date_dimension": map_date,
    "merchant_dimension": map_merchant,
    "location_dimension": map_location,
    "customer_dimension": map_customer,
    "fraud_dimension": map_fraud,
    "transaction_fact": map_fact,
}
