"""Jobs over the landed transaction feed (`txn_feed`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema, session
from cardwatch.functions import casts
from cardwatch.operators import cleaning, dimensions, fields, mapping, quality, reports, rings, star, velocity
from cardwatch.sources import feed as feed_source
from cardwatch.sources import staging, warehouse
from cardwatch.sources.tables import read_table, spread


def decode_feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Every landed record with its feed metadata and 52 source fields as text."""
    session.use_utc(spark)
    return feed_source.decode_feed_records(spread(read_table(spark, base, "txn_feed")))


def cleaned_rows(spark: SparkSession, base: str, device_profile: str = "staging") -> DataFrame:
    """Row-wise cleaned feed (coordinates not filled): for jobs that do not use them."""
    return cleaning.clean_rows(decode_feed_records(spark, base), device_profile)


def clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, typed feed records, missing coordinates filled with the batch means."""
    return cleaning.clean_transactions(decode_feed_records(spark, base))


def parse_device_info(spark: SparkSession, base: str) -> DataFrame:
    return fields.parse_device_info(decode_feed_records(spark, base))


def unwrap_list_text(spark: SparkSession, base: str) -> DataFrame:
    return fields.unwrap_list_text(decode_feed_records(spark, base))


def coordinate_means(spark: SparkSession, base: str) -> DataFrame:
    decoded = decode_feed_records(spark, base)
    typed = decoded.select(*[casts.to_double(F.col(c)).alias(c) for c in cleaning.COORDINATES])
    means = cleaning.column_means(typed)
    return means.select(F.col("Latitude").alias("mean_latitude"), F.col("Longitude").alias("mean_longitude"))


def impute_coordinates(spark: SparkSession, base: str) -> DataFrame:
    decoded = decode_feed_records(spark, base)
    typed = decoded.select(*fields.KEY, *[casts.to_double(F.col(c)).alias(c) for c in cleaning.COORDINATES])
    return cleaning.impute_mean(typed)


def calendar_fields(spark: SparkSession, base: str) -> DataFrame:
    return fields.calendar_fields(decode_feed_records(spark, base))


def flags_to_int(spark: SparkSession, base: str) -> DataFrame:
    return fields.flags_to_int(decode_feed_records(spark, base))


def derive_date_key(spark: SparkSession, base: str) -> DataFrame:
    return fields.derive_date_key(decode_feed_records(spark, base))


def derive_location_key(spark: SparkSession, base: str) -> DataFrame:
    return fields.derive_location_key(decode_feed_records(spark, base))


def quarantine_bad_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write failing records with their reason to the quarantine table and passing
    records, unchanged, beside it (one pass); return the quarantined rows."""
    session.use_utc(spark)
    target = target or session.run_folder(spark, "quarantine")
    quality.write_by_validity(spread(read_table(spark, base, "txn_feed")), target)
    return spark.read.parquet(f"{target}/quarantined").select(
        "feed_partition", "feed_offset", "lake_path", "value", "reason")


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.data_quality_report(decode_feed_records(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_arrival_report(decode_feed_records(spark, base))


# Star schema staging tables and their warehouse mappings.

def customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    return star.customer_dimension(cleaned_rows(spark, base))


def location_dimension(spark: SparkSession, base: str) -> DataFrame:
    return star.location_dimension(clean_transactions(spark, base))


def date_dimension(spark: SparkSession, base: str) -> DataFrame:
    return star.date_dimension(cleaned_rows(spark, base))


def fraud_dimension(spark: SparkSession, base: str) -> DataFrame:
    return star.fraud_dimension(cleaned_rows(spark, base))


def merchant_dimension(spark: SparkSession, base: str) -> DataFrame:
    return star.merchant_dimension(cleaned_rows(spark, base))


def transaction_fact(spark: SparkSession, base: str) -> DataFrame:
    return star.transaction_fact(cleaned_rows(spark, base))


def audit_star_keys(spark: SparkSession, base: str) -> DataFrame:
    """Missing and repeated keys of the staged star schema, per relationship."""
    clean = session.materialize(clean_transactions(spark, base), "cleaned_rows")
    return star.audit_keys(star.build_star(clean))


def map_date_dimension(spark: SparkSession, base: str) -> DataFrame:
    return mapping.map_date(date_dimension(spark, base))


def map_merchant_dimension(spark: SparkSession, base: str) -> DataFrame:
    return mapping.map_merchant(merchant_dimension(spark, base))


def map_location_dimension(spark: SparkSession, base: str) -> DataFrame:
    return mapping.map_location(location_dimension(spark, base))


def map_customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    return mapping.map_customer(customer_dimension(spark, base))


def map_fraud_dimension(spark: SparkSession, base: str) -> DataFrame:
    return mapping.map_fraud(fraud_dimension(spark, base))


def map_fact_table(spark: SparkSession, base: str) -> DataFrame:
    return mapping.map_fact(transaction_fact(spark, base))


def stage_history_star(spark: SparkSession, base: str, target: str | None = None, file_format: str = "csv") -> str:
    """Clean the whole feed and write the six staging tables; returns their folder.

    The row-wise cleaned feed is written once to the shared checkpoint folder,
    so the means and the six writes read it instead of decoding the feed again.
    """
    target = target or session.run_folder(spark, "staging")
    # The feed is decoded and cleaned once; the coordinate means and the six
    # tables then read the materialised rows.
    clean = cleaning.impute_mean(session.materialize(cleaned_rows(spark, base)))
    staging.write_staging(star.build_star(clean), target, file_format)
    return target


def stage_star_with_keys(spark: SparkSession, base: str, target: str | None = None,
                         fraud_keys: str | None = None) -> DataFrame:
    """Stage the star schema with every missing surrogate key derived, in place of earlier
    tables below `target`. Returns the fact rows with their Location_ID_SK.

    `fraud_keys` is the folder of the stored fraud keys; pass the same one in every run.
    """
    target = target or session.run_folder(spark, "staging")
    clean = session.materialize(clean_transactions(spark, base), "cleaned_rows")
    whole = session.materialize(
        dimensions.complete_keys(clean, read_table(spark, base, "dwh_merchants"), fraud_keys or f"{target}/fraud_keys"),
        "rows_with_keys",
    )
    session.discard(clean)
    staging.replace_staging(star.build_star(whole), target)
    names = [*schema.TRANSACTION_FACT, "Location_ID_SK"]
    return whole.select(*[F.col(f"`{c}`").alias(schema.snake_case(c)) for c in names])


def load_warehouse(spark: SparkSession, base: str, target: warehouse.WarehouseTarget | None = None,
                   mode: str = "append") -> DataFrame:
    """Stage the feed, read the staging files back as text, map them, and append
    the six warehouse tables in load order. Returns the fact rows appended."""
    folder = stage_history_star(spark, base)
    target = target or warehouse.WarehouseTarget(kind="path", location=session.run_folder(spark, "warehouse"))
    mapped = warehouse.load_warehouse(staging.read_staging(spark, folder), target, mode)
    return mapped["transaction_fact_table"]


# Reports.

def merchant_currency_fraud_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.merchant_currency_fraud_summary(cleaned_rows(spark, base))


def fraud_summary_by_attribute(spark: SparkSession, base: str) -> DataFrame:
    return reports.fraud_summary_by_attribute(cleaned_rows(spark, base))


def fraud_rollup_by_month_channel(spark: SparkSession, base: str) -> DataFrame:
    return reports.fraud_rollup_by_month_channel(cleaned_rows(spark, base))


def top_merchants_by_fraud_amount(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_merchants_by_fraud_amount(cleaned_rows(spark, base))


def fraud_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.fraud_rate_by_hour(cleaned_rows(spark, base))


def customer_fraud_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_fraud_profile(cleaned_rows(spark, base))


def approx_distinct_customers_per_merchant(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_customers_per_merchant(cleaned_rows(spark, base))


def approx_amount_quantiles_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_channel(cleaned_rows(spark, base))


def merchants_missing_from_warehouse(spark: SparkSession, base: str) -> DataFrame:
    return reports.merchants_missing_from_warehouse(cleaned_rows(spark, base), read_table(spark, base, "dwh_merchants"))


# Warehouse dimension maintenance.

def assign_merchant_keys(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.assign_merchant_keys(cleaned_rows(spark, base), read_table(spark, base, "dwh_merchants"))


def upsert_merchant_lookup(spark: SparkSession, base: str, target: warehouse.WarehouseTarget | None = None) -> DataFrame:
    """Insert the feed's new merchant names, with fresh keys, into the warehouse
    merchant lookup and return the lookup. Only new rows are appended, so a rerun
    on the same feed adds nothing. Without a target, the lookup is a copy of
    `dwh_merchants` in the run folder."""
    if target is None:
        target = warehouse.WarehouseTarget(kind="path", location=session.run_folder(spark, "warehouse"))
        seed = read_table(spark, base, "dwh_merchants")
        target.write(seed.select("merchant_id", "merchant_name", "loaded_at", F.lit("existing").alias("source")),
                     "merchant_dimension", "errorifexists")
    current = target.read(spark, "merchant_dimension")
    keys = dimensions.assign_merchant_keys(cleaned_rows(spark, base), current)
    # Materialised first: the rows to insert are computed from the table they go into.
    target.write(session.materialize(dimensions.new_merchant_rows(keys)), "merchant_dimension", "append")
    return target.read(spark, "merchant_dimension")


def upsert_customer_dimension(spark: SparkSession, base: str, target: warehouse.WarehouseTarget | None = None,
                              mode: str = "errorifexists") -> DataFrame:
    """Merge the feed's latest customer attributes into the warehouse customer
    table and write the merged table to `target`; returns it. Replacing an
    existing target table needs `mode="overwrite"`; by default the write fails
    if the table exists."""
    target = target or warehouse.WarehouseTarget(kind="path", location=session.run_folder(spark, "warehouse"))
    merged = dimensions.upsert_customer_dimension(cleaned_rows(spark, base), read_table(spark, base, "dwh_customers"))
    # Materialised first, so the target may also be the table the merge read.
    target.write(session.materialize(merged), "customer_dimension", mode)
    return target.read(spark, "customer_dimension")


def customer_dimension_history(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.customer_dimension_history(cleaned_rows(spark, base))


def current_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Retries, redeliveries and status corrections settled into one row per transaction."""
    return dimensions.current_transactions(cleaned_rows(spark, base))


def customer_velocity(spark: SparkSession, base: str) -> DataFrame:
    """How fast each customer was spending just before every settled transaction."""
    return velocity.customer_velocity(current_transactions(spark, base))


def customer_rings(spark: SparkSession, base: str) -> DataFrame:
    """Which customers hang together by shared cards and phone numbers."""
    return rings.customer_rings(cleaned_rows(spark, base))


def dashboard_table(spark: SparkSession, base: str) -> DataFrame:
    """The wide table that dashboards read."""
    return star.dashboard_table(session.materialize(cleaned_rows(spark, base), "cleaned_rows"))
