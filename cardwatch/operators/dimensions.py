"""Keeping warehouse dimensions up to date from the feed: merchant keys, the
merchant lookup, customer upserts and customer attribute history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema, session
from cardwatch.functions import keys
from cardwatch.operators import mapping, ordered

CUSTOMER_KEY = ["customer_id", "card_type"]
CUSTOMER_ATTRIBUTES = [name for _, name, _ in schema.CUSTOMER_MAPPING]
RECORD_ORDER = ["_ts", "published_at", "feed_partition", "feed_offset"]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def assign_merchant_keys(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """A key for every distinct non-NULL merchant name of the feed (exact text).

    A name already in the lookup keeps its id there (the smallest if several);
    new names are numbered after the lookup's largest id (from 1 when empty) in
    ascending binary order of the name, so reruns give the same keys.
    """
    names = clean.where(_c("Merchant Name").isNotNull()).select(_c("Merchant Name").alias("merchant_name")).distinct()
    known = lookup.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(F.min("merchant_id").alias("known_key"))
    top = F.coalesce(lookup.agg(F.max("merchant_id")).scalar(), F.lit(0).cast("bigint"))
    matched = names.join(known, "merchant_name", "left")
    new = matched.where(F.col("known_key").isNull()).select("merchant_name")
    ranks = ordered.distinct_rank(new, "merchant_name").withColumnRenamed("value", "merchant_name")
    return (
        matched.join(ranks, "merchant_name", "left")
        .select(
            "merchant_name",
            F.coalesce(F.col("known_key"), top + 1 + F.col("rank")).cast("bigint").alias("merchant_key"),
            F.col("known_key").isNull().alias("is_new"),
        )
    )


def new_merchant_rows(keys: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Lookup rows to insert: one per new name with its fresh key (source 'feed')."""
    loaded = run_time if run_time is not None else F.current_timestamp()
    return keys.where("is_new").select(
        F.col("merchant_key").alias("merchant_id"), "merchant_name", loaded.alias("loaded_at"), F.lit("feed").alias("source")
    )


def upsert_merchant_lookup(lookup: DataFrame, keys: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The lookup after adding new names: existing rows unchanged (source
    'existing'), plus one row per new name with its fresh key (source 'feed')."""
    existing = lookup.select("merchant_id", "merchant_name", "loaded_at", F.lit("existing").alias("source"))
    return existing.unionByName(new_merchant_rows(keys, run_time))


def extend_key_table(ids: DataFrame, folder: str, first: int = 1) -> DataFrame:
    """The stored table of surrogate keys (id, key) after adding the texts of `ids` that it lacks.

    Keys are numbers, so different ids never share one, and a key stays with its id in all
    later runs. A new table starts at `first`.
    """
    spark = ids.sparkSession
    known = session.stored_table(spark, folder, "id string, key bigint")
    new = ids.where(F.col("id").isNotNull()).distinct().join(known, "id", "left_anti")
    next_key = (known.agg(F.max("key")).first()[0] or first - 1) + 1
    ranked = ordered.distinct_rank(new, "id").select(F.col("value").alias("id"), (F.col("rank") + F.lit(next_key)).alias("key"))
    ranked.select("id", F.col("key").cast("bigint")).write.mode("append").parquet(folder)
    return session.stored_table(spark, folder, "id string, key bigint")


def _fill_key(rows: DataFrame, column: str, lacks: Column, names: Column, table: DataFrame) -> DataFrame:
    """Fill `column` from a key table (id, key) where `lacks` holds. Only such rows are joined."""
    found = rows.where(lacks).withColumn("_name", names).join(
        table.select(F.col("id").alias("_id"), F.col("key").alias("_key")), F.col("_name") == F.col("_id"), "left"
    )
    filled = found.withColumn(column, F.col("_key").cast(rows.schema[column].dataType)).drop("_name", "_id", "_key")
    return rows.where(~lacks).unionByName(filled)


def complete_keys(clean: DataFrame, merchants: DataFrame, fraud_keys: str) -> DataFrame:
    """Cleaned rows in which every null or blank surrogate key is derived.

    Date_ID comes from the timestamp, Location_ID_SK from customer and address, Merchant ID
    from the key of the merchant's name (null without a name), and Fraud_ID_SK from the
    stored key table in folder `fraud_keys`, one key per Transaction ID (a null id counts as
    an empty one). Keys that are there stay as they are. `clean` is read several times.
    """
    def blank(name: str) -> Column:
        return F.coalesce(~_c(name).rlike(r"\S"), F.lit(True))

    address = keys.location_key(*[_c(c) for c in ("Customer ID", "Address", "City", "Country")])
    rows = clean.withColumns({
        "Date_ID": F.when(blank("Date_ID"), keys.date_key(_c(schema.TIMESTAMP))).otherwise(_c("Date_ID")),
        "Location_ID_SK": F.coalesce(_c("Location_ID_SK"), address),
        "Merchant ID": _c("Merchant ID").cast("bigint"),
    })
    by_name = assign_merchant_keys(clean, merchants).select(F.col("merchant_name").alias("id"), F.col("merchant_key").alias("key"))
    rows = _fill_key(rows, "Merchant ID", _c("Merchant ID").isNull(), _c("Merchant Name"), by_name)
    # New keys start above the recorded ones, as far as those leave room.
    given = clean.agg(F.max(F.when(_c("Fraud_ID_SK").try_cast("bigint") < 1 << 62, _c("Fraud_ID_SK").try_cast("bigint")))).first()[0]
    transaction = F.coalesce(_c("Transaction ID"), F.lit(""))
    lacking = clean.where(blank("Fraud_ID_SK")).select(transaction.alias("id"))
    by_transaction = extend_key_table(lacking, fraud_keys, max(given or 0, 0) + 1)
    return _fill_key(rows, "Fraud_ID_SK", blank("Fraud_ID_SK"), transaction, by_transaction)


ORDER_MAPPING = [
    ("_ts", "_ts", "timestamp"), ("published_at", "published_at", "timestamp"),
    ("feed_partition", "feed_partition", "int"), ("feed_offset", "feed_offset", "bigint"),
    ("lake_path", "lake_path", "string"),
]
# Records tied on every ordering column (a redelivered offset) are ordered by
# their landing file and then their attributes, so versions are deterministic.
HISTORY_ORDER = RECORD_ORDER + ["lake_path"] + [c for c in CUSTOMER_ATTRIBUTES if c not in CUSTOMER_KEY]


def _mapped_customers(clean: DataFrame) -> DataFrame:
    """Customer attributes in warehouse names and types, with the record order."""
    src = clean.select(
        *[_c(c) for c in schema.CUSTOMER_DIMENSION],
        _c(schema.TIMESTAMP).alias("_ts"), "published_at", "feed_partition", "feed_offset", "lake_path",
    )
    return mapping.apply_mapping(src, schema.CUSTOMER_MAPPING + ORDER_MAPPING, "customer_dimension")


def latest_customers(clean: DataFrame) -> DataFrame:
    """Per (customer_id, card_type), the mapped attributes of the latest record:
    latest timestamp (NULL oldest), then latest published_at, larger partition,
    larger offset. A max over a struct, so partial aggregation pre-reduces every
    task and a very active customer costs no hot task."""
    rows = _mapped_customers(clean.where(_c("Customer ID").isNotNull()))
    latest = F.max(F.struct(*[F.col(c) for c in RECORD_ORDER], *[F.col(c) for c in CUSTOMER_ATTRIBUTES]))
    grouped = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in CUSTOMER_KEY]).agg(latest.alias("r"))
    return grouped.select(*[F.col(f"r.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES])


def upsert_customer_dimension(clean: DataFrame, customers: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The customer table after merging the feed's latest attributes.

    Rows whose (customer_id, card_type) is in the feed are replaced by the
    feed's latest row; new keys are inserted; other rows stay as they are,
    repeats included. The feed's latest rows (one per key) are materialised
    once and used twice, as anti-join keys and as inserted rows, so the feed is
    decoded once; a key repeated many times in the existing table is a skewed
    anti-join side, which adaptive execution splits.
    """
    loaded = run_time if run_time is not None else F.current_timestamp()
    feed = session.materialize(latest_customers(clean))
    keys = feed.select(*[F.col(k).alias(f"_f_{k}") for k in CUSTOMER_KEY])
    match = None
    for k in CUSTOMER_KEY:
        cond = F.col(k).eqNullSafe(F.col(f"_f_{k}"))
        match = cond if match is None else match & cond
    kept = customers.join(keys, match, "left_anti").select(
        *CUSTOMER_ATTRIBUTES, "loaded_at", F.lit("existing").alias("source")
    )
    fresh = feed.select(*CUSTOMER_ATTRIBUTES, loaded.alias("loaded_at"), F.lit("feed").alias("source"))
    return kept.unionByName(fresh)


def customer_dimension_history(clean: DataFrame) -> DataFrame:
    """Dated versions of each (customer_id, card_type): a version starts at the
    first record and whenever any mapped attribute differs from the previous
    record's (NULL equal to NULL; a change back is a new version).

    The previous record and the next version start come from
    `ordered.neighbour_in_order`, so a very active customer is spread over
    many tasks instead of one window partition.
    """
    rows = _mapped_customers(clean.where(_c("Customer ID").isNotNull() & _c(schema.TIMESTAMP).isNotNull()))
    attrs = F.struct(*[F.col(c) for c in CUSTOMER_ATTRIBUTES if c not in CUSTOMER_KEY])
    marked = ordered.neighbour_in_order(rows.withColumn("_a", attrs), CUSTOMER_KEY, HISTORY_ORDER, "_a", "_prev")
    starts = marked.where(F.col("_prev").isNull() | ~F.col("_a").eqNullSafe(F.col("_prev")))
    versions = ordered.neighbour_in_order(starts.drop("_prev"), CUSTOMER_KEY, HISTORY_ORDER, "_ts", "valid_to", following=True)
    return versions.select(
        *CUSTOMER_ATTRIBUTES,
        F.col("_ts").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def version_at(rows: DataFrame, history: DataFrame, time: str) -> DataFrame:
    """Each row of `rows` with the customer version that was valid at its `time`.

    `history` is `customer_dimension_history`. Rows match by customer_id and card_type, a
    null card type as a value of its own. Without a valid version its columns are null;
    they are valid_from, valid_to and the other attributes, in place of columns of `rows`
    with the same names. Versions and rows are ordered together and each row takes the last
    version before it, so a customer with many rows is spread over many tasks.
    """
    attributes = ["valid_from", "valid_to", *[c for c in CUSTOMER_ATTRIBUTES if c not in CUSTOMER_KEY]]
    version = F.struct(*attributes)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    # Of versions that begin together, the one that lasts comes last.
    end = F.coalesce("valid_to", F.to_timestamp(F.lit("9999-12-31")))
    timeline = history.select(
        *CUSTOMER_KEY, F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), end.alias("_end"), version.alias("_version"),
    ).unionByName(
        rows.select(*CUSTOMER_KEY, F.col(time).alias("_at"), F.lit(1).alias("_kind"), row.alias("_row")), allowMissingColumns=True
    )
    latest = ordered.carry_forward(timeline, CUSTOMER_KEY, ["_at", "_kind", "_end"], "_version", "_found").where("_kind = 1")
    valid = F.col("_at").isNotNull() & (F.col("_found.valid_to").isNull() | (F.col("_at") < F.col("_found.valid_to")))
    kept = [F.col(f"_row.`{c}`") for c in rows.columns if c not in attributes]
    return latest.select(*kept, *[F.when(valid, F.col(f"_found.{c}")).alias(c) for c in attributes])


def current_transactions(clean: DataFrame) -> DataFrame:
    """One row per Transaction ID, the latest by publishing time and then by place in
    the topic, with the number of `records` it stands for. Blank ids are left out."""
    names = [*schema.TRANSACTION_FACT, schema.TIMESTAMP, "Fraud Flag", "published_at"]
    values = F.struct(*[F.col(f"`{c}`").alias(schema.snake_case(c)) for c in names])
    place = F.struct("published_at", "feed_partition", "feed_offset", "lake_path")
    return (
        clean.where(F.col("`Transaction ID`").rlike(r"\S"))
        .select(F.col("`Transaction ID`").alias("id"), values.alias("row"), place.alias("place"))
        .groupBy("id").agg(F.max_by("row", "place").alias("row"), F.count("*").alias("records"))
        .select("row.*", "records")
    )
