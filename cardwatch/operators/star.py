"""The staging star schema: five dimensions and one fact table from cleaned rows.

Dimensions are distinct over the whole row, so a key can appear on several rows
(a customer with two card types, a minute key with several timestamps); readers
that join on a key reduce the dimension to one row per key first. The fact table
keeps every row, repeats included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.functions import calendar


def _cols(names: list[str]):
    return [F.col(f"`{c}`") for c in names]


def add_calendar_fields(df: DataFrame) -> DataFrame:
    """`Full_date` (the transaction timestamp, seconds kept) and `weekday` (Sunday 1)."""
    ts = F.col(f"`{schema.TIMESTAMP}`")
    return df.withColumns({"Full_date": ts, "weekday": calendar.weekday(ts)})


def customer_dimension(clean: DataFrame) -> DataFrame:
    return clean.select(*_cols(schema.CUSTOMER_DIMENSION)).distinct()


def location_dimension(clean: DataFrame) -> DataFrame:
    return clean.select(*_cols(schema.LOCATION_DIMENSION)).distinct()


def date_dimension(clean: DataFrame) -> DataFrame:
    return add_calendar_fields(clean).select(*_cols(schema.DATE_DIMENSION)).distinct()


def fraud_dimension(clean: DataFrame) -> DataFrame:
    return clean.select(*_cols(schema.FRAUD_DIMENSION)).distinct()


def merchant_dimension(clean: DataFrame) -> DataFrame:
    return clean.select(*_cols(schema.MERCHANT_DIMENSION)).distinct()


def transaction_fact(clean: DataFrame) -> DataFrame:
    return clean.select(*_cols(schema.TRANSACTION_FACT))


BUILDERS = {
    "date_dimension": date_dimension,
    "merchant_dimension": merchant_dimension,
    "location_dimension": location_dimension,
    "customer_dimension": customer_dimension,
    "fraud_dimension": fraud_dimension,
    "transaction_fact": transaction_fact,
}


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """All six staging tables from one cleaned DataFrame (persist it first when
    the six are written, so the feed is decoded once)."""
    return {name: build(clean) for name, build in BUILDERS.items()}


# Joins that dashboards make: (relationship, first table, second table, key).
RELATIONSHIPS = [
    ("fact-customer", "transaction_fact", "customer_dimension", "Customer ID"),
    ("fact-merchant", "transaction_fact", "merchant_dimension", "Merchant ID"),
    ("fact-date", "transaction_fact", "date_dimension", "Date_ID"),
    ("fact-fraud", "transaction_fact", "fraud_dimension", "Fraud_ID_SK"),
    ("customer-location", "customer_dimension", "location_dimension", "Location_ID_SK"),
]


def audit_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relationship: what a join on its key would drop or multiply.

    Both tables are counted per key before they meet, so a key with many rows on each
    side costs one row, and `joined_rows` is known without making the join.
    """
    def audit(relationship: str, first: str, second: str, key: str) -> DataFrame:
        left = tables[first].groupBy(F.col(f"`{key}`").alias("key")).agg(F.count("*").alias("n_first"))
        right = tables[second].where(F.col(f"`{key}`").isNotNull()).groupBy(F.col(f"`{key}`").alias("key")).agg(
            F.count("*").alias("n_second")
        )

        def total(column) -> F.Column:
            return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

        return left.join(right, "key", "full").agg(
            total("n_first").alias("rows"),
            total(F.when(F.col("key").isNull(), F.col("n_first"))).alias("null_keys"),
            F.count("n_second").alias("keys"),
            F.count_if(F.col("n_second") > 1).alias("repeated_keys"),
            total(F.col("n_first") * F.col("n_second")).alias("joined_rows"),
        ).select(F.lit(relationship).alias("relationship"), "*")

    return reduce(DataFrame.unionByName, [audit(*r) for r in RELATIONSHIPS])


def _latest_values(clean: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The latest record's values per key, so that a join on the key repeats no row."""
    place = F.struct("published_at", "feed_partition", "feed_offset", "lake_path")
    values = F.struct(*[F.col(f"`{c}`").alias(schema.snake_case(c)) for c in columns])
    name = schema.snake_case(key)
    return clean.where(F.col(f"`{key}`").isNotNull()).groupBy(F.col(f"`{key}`").alias(name)).agg(
        F.max_by(values, place).alias("latest")
    ).select(name, "latest.*")


def dashboard_table(clean: DataFrame) -> DataFrame:
    """The star schema as one wide table: every fact row once, with its merchant, its
    customer and that customer's location as their latest records describe them."""
    facts = clean.select(
        F.col("`Transaction ID`").alias("transaction_id"), F.col(f"`{schema.TIMESTAMP}`").alias("transaction_time"),
        *[F.col(f"`{c}`").alias(schema.snake_case(c)) for c in (
            "Transaction Amount", "Currency", "Transaction Channel", "Transaction Status", "Fraud Flag", "Customer ID", "Merchant ID",
        )],
    )
    merchants = _latest_values(clean, "Merchant ID", ["Merchant Name"])
    locations = _latest_values(clean, "Location_ID_SK", ["City", "Customer State"])
    customers = _latest_values(clean, "Customer ID", ["Country", "Income Bracket", "Bank Name", "Location_ID_SK"])
    customers = customers.join(locations, schema.snake_case("Location_ID_SK"), "left")
    wide = facts.join(merchants, "merchant_id", "left").join(customers, "customer_id", "left")
    return wide.select(*facts.columns, "merchant_name", "country", "income_bracket", "bank_name", "location_id_sk", "city", "customer_state")
