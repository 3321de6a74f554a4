"""Cleaning, star tables, mapping, staging round trips, CSV exports and the warehouse load."""

from datetime import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.operators import cleaning, dimensions, mapping, star
from cardwatch.plans import exports, feed
from cardwatch.sources import csv_export, staging, warehouse
from cardwatch.sources.feed import decode_feed_records
from tests.conftest import data_dir


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def feed_rows(spark, values):
    rows = [(0, i, None, "lake/x.json", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "feed_partition int, feed_offset bigint, published_at timestamp, lake_path string, value string")


def test_decode_keeps_every_record_and_blanks_undecodable_ones(spark):
    # Made-up records for the test; the second and fourth are deliberately malformed.
    values = ['{"Transaction ID": "T1", "Latitude": "1.5", "Card Present": "Y"}', '{"Transaction ID": "T2"', None, "[1, 2]"]
    out = decode_feed_records(feed_rows(spark, values)).orderBy("feed_offset").collect()
    assert [r["Transaction ID"] for r in out] == ["T1", None, None, None]
    assert out[0]["Latitude"] == "1.5" and len(out[0]) == 4 + len(schema.SOURCE_HEADERS)


def test_impute_fails_when_a_column_has_no_value(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "Latitude double, Longitude double")
    with pytest.raises(Exception, match="cannot impute Latitude"):
        cleaning.impute_mean(df).collect()


def test_impute_fills_null_and_nan_with_mean(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 0.0), (None, 0.0), (float("nan"), 0.0)], "Latitude double, Longitude double")
    assert [r[0] for r in cleaning.impute_mean(df).collect()] == [1.0, 3.0, 2.0, 2.0]


def test_date_dimension_keeps_seconds_under_one_minute_key(spark):
    values = ['{"Transaction Date/Time": "2024-01-07 09:05:01", "Date_ID": "202401070905"}',
              '{"Transaction Date/Time": "2024-01-07 09:05:30", "Date_ID": "202401070905"}']
    dim = star.date_dimension(cleaning.clean_rows(decode_feed_records(feed_rows(spark, values))))
    rows = dim.collect()
    assert len(rows) == 2 and {r["Date_ID"] for r in rows} == {"202401070905"}


def test_mapping_fails_on_missing_source_column(spark):
    df = spark.createDataFrame([("x",)], "`Merchant_ID` string")
    with pytest.raises(mapping.MissingSourceColumn, match="Merchant ID"):
        mapping.map_merchant(df)


def test_mapping_types(spark):
    df = spark.createDataFrame([("12", "17.0", "n"), ("a1", " 3 ", "m")], "`Date_ID` string, `Fraud_ID_SK` string, x string")
    out = mapping.apply_mapping(df, [("Date_ID", "date_id", "bigint"), ("Fraud_ID_SK", "fraud_id_sk", "bigint")])
    assert [tuple(r) for r in out.collect()] == [(12, None), (None, 3)]


ODD_TEXT = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', '  padded  ', '', None, 'ünïcødé 中文', '\\N literal']


def test_staging_csv_round_trip_keeps_text(spark):
    base = scratch()
    df = spark.createDataFrame([(t, str(i)) for i, t in enumerate(ODD_TEXT)], "`Merchant Name` string, `Merchant ID` string")
    staging.write_staging({"merchant_dimension": df}, base)
    back = staging.read_staging_table(spark, base, "merchant_dimension")
    got = sorted((r["Merchant ID"], r["Merchant Name"]) for r in back.collect())
    want = sorted((str(i), t) for i, t in enumerate(ODD_TEXT))
    # A literal \\N cell cannot be told apart from NULL in CSV; everything else survives.
    assert [g for g in got if g[1] != "\\N" and g[0] != "8"] == [w for w in want if w[0] != "8"]


def test_parse_source_csv_handles_multiline_quotes_and_header_order(spark):
    # Made-up export lines for the test, with a quoted line break and doubled quotes.
    header = 'Transaction ID,"Transaction Notes",Currency'
    lines = [
        ("a.csv", 1, header),
        ("a.csv", 2, 'T1,"two\nlines",USD'.split("\n")[0]),
        ("a.csv", 3, 'lines",USD'),
        ("a.csv", 4, 'T2,"say ""hi""",'),
        ("a.csv", 5, 'T3,,EUR'),
        ("b.csv", 1, 'Currency,Transaction ID'),
        ("b.csv", 2, 'GBP,T4'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = {(r["file_name"], r["record_no"]): (r["Transaction ID"], r["Transaction Notes"], r["Currency"], r["Card Type"])
           for r in csv_export.parse_source_csv(df.repartition(3)).collect()}
    assert out == {
        ("a.csv", 1): ("T1", "two\nlines", "USD", None),
        ("a.csv", 2): ("T2", 'say "hi"', "", None),
        ("a.csv", 3): ("T3", "", "EUR", None),
        ("b.csv", 1): ("T4", None, "GBP", None),
    }


def test_encode_json_round_trip(spark):
    import json
    base = data_dir("odd")
    records = exports.parse_source_csv(spark, base)
    encoded = csv_export.encode_json_records(records)
    joined = records.join(encoded, ["file_name", "record_no"])
    for r in joined.limit(200).collect():
        obj = json.loads(r["value"])
        for h in schema.SOURCE_HEADERS:
            assert obj.get(h) == r[h]


def test_publish_csv_to_topic_writes_each_record_once(spark):
    base = data_dir("sf0.001")
    out = exports.publish_csv_to_topic(spark, base, topic_root=scratch())
    assert out.count() == exports.encode_json_records(spark, base).count()
    assert out.select("file_name", "record_no").distinct().count() == out.count()


def test_load_warehouse_appends_in_order_and_rerun_repeats(spark):
    base = data_dir("sf0.001")
    target = warehouse.WarehouseTarget(kind="path", location=scratch())
    appended = feed.load_warehouse(spark, base, target=target)
    fact = feed.map_fact_table(spark, base)
    assert appended.count() == fact.count()
    feed.load_warehouse(spark, base, target=target)
    stored = spark.read.parquet(os.path.join(target.location, "dwh", "transaction_fact_table"))
    assert stored.count() == 2 * fact.count()
    feed.load_warehouse(spark, base, target=target, mode="overwrite")
    assert spark.read.parquet(os.path.join(target.location, "dwh", "transaction_fact_table")).count() == fact.count()


def test_load_warehouse_stops_before_writing_on_missing_column(spark):
    base = scratch()
    tables = {name: spark.createDataFrame([("x",)] , "a string") for name in schema.STAR_TABLES}
    target = warehouse.WarehouseTarget(kind="path", location=base)
    with pytest.raises(mapping.MissingSourceColumn):
        warehouse.load_warehouse(tables, target)
    assert not os.path.exists(os.path.join(base, "dwh"))


def test_load_warehouse_over_jdbc(spark):
    url = f"jdbc:derby:memory:dwh{os.getpid()};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(props["driver"])
    except Exception:
        pytest.skip("no embedded JDBC driver on the classpath")
    folder = feed.stage_history_star(spark, data_dir("sf0.001"))
    target = warehouse.WarehouseTarget(kind="jdbc", location=url, properties=props, schema_name="APP")
    mapped = warehouse.load_warehouse(staging.read_staging(spark, folder), target)
    back = spark.read.jdbc(url, "APP.transaction_fact_table", properties=props)
    assert back.count() == mapped["transaction_fact_table"].count()


def test_upserts_and_merchant_keys(spark):
    clean = spark.createDataFrame(
        [("Shop A", 1), ("Shop B", 2), ("shop a", 3), (None, 4)], "`Merchant Name` string, n int")
    lookup = spark.createDataFrame([(10, "Shop A", None), (7, "Shop A", None), (12, "Other", None)],
                                   "merchant_id bigint, merchant_name string, loaded_at timestamp")
    keys = {r["merchant_name"]: (r["merchant_key"], r["is_new"]) for r in dimensions.assign_merchant_keys(clean, lookup).collect()}
    assert keys == {"Shop A": (7, False), "Shop B": (13, True), "shop a": (14, True)}
    merged = dimensions.upsert_merchant_lookup(lookup, dimensions.assign_merchant_keys(clean, lookup))
    assert merged.count() == 5
    again = dimensions.upsert_merchant_lookup(merged.drop("source"), dimensions.assign_merchant_keys(clean, merged.drop("source")))
    assert again.where("source = 'feed'").count() == 0


def test_upsert_merchant_lookup_job_is_idempotent(spark):
    base = data_dir("sf0.001")
    target = warehouse.WarehouseTarget(kind="path", location=scratch())
    lookup = spark.read.parquet(f"{base}/dwh_merchants.parquet")
    target.write(lookup.withColumn("source", F.lit("existing")), "merchant_dimension", "overwrite")
    first = feed.upsert_merchant_lookup(spark, base, target=target).count()
    second = feed.upsert_merchant_lookup(spark, base, target=target).count()
    assert first == second >= lookup.count()


def test_quarantine_job_writes_both_outcomes(spark):
    base = data_dir("odd")
    target = scratch() + "/q"
    bad = feed.quarantine_bad_records(spark, base, target=target)
    passed = spark.read.parquet(f"{target}/passed")
    assert bad.count() + passed.count() == spark.read.parquet(f"{base}/txn_feed.parquet").count()
    assert passed.columns == spark.read.parquet(f"{base}/txn_feed.parquet").columns


def test_json_lake_and_training_csv_readers(spark):
    from cardwatch.sources import lake
    root = scratch()
    feed_df = spark.read.parquet(f"{data_dir('sf0.001')}/txn_feed.parquet").where("value IS NOT NULL")
    feed_df.select("value").write.text(f"{root}/lake/2024/01/02/03")
    landed = lake.read_json_lake(spark, f"{root}/lake/" + lake.HISTORY_GLOB)
    assert landed.count() == feed_df.count()
    assert len(landed.columns) == len(schema.SOURCE_HEADERS) + 1
    labelled = spark.read.parquet(f"{data_dir('sf0.001')}/labelled_txns.parquet").select("transaction_id", "transaction_amount")
    labelled.write.option("header", "true").csv(f"{root}/train")
    back = lake.read_training_csv(spark, f"{root}/train")
    assert back.count() == labelled.count() and dict(back.dtypes)["transaction_amount"] == "double"


def test_upsert_customer_dimension_semantics(spark):
    from datetime import datetime
    base = data_dir("sf0.001")
    clean = feed.cleaned_rows(spark, base)
    latest = dimensions.latest_customers(clean)
    feed_keys = {(r["customer_id"], r["card_type"]) for r in latest.collect()}
    some = sorted(feed_keys, key=str)[0]
    existing_schema = spark.read.parquet(f"{base}/dwh_customers.parquet").schema
    row = {f.name: None for f in existing_schema}
    old = dict(row, customer_id=some[0], card_type=some[1], first_name="Old", loaded_at=datetime(2023, 1, 1))
    other = dict(row, customer_id="NOT-IN-FEED", card_type=None, first_name="Keep", loaded_at=datetime(2023, 1, 1))
    existing = spark.createDataFrame([old, old, other, other], existing_schema)
    merged = dimensions.upsert_customer_dimension(clean, existing).collect()
    assert sum(1 for r in merged if r["customer_id"] == "NOT-IN-FEED" and r["source"] == "existing") == 2
    assert not any(r["first_name"] == "Old" for r in merged)
    assert sum(1 for r in merged if r["source"] == "feed") == len(feed_keys)


def test_staging_write_keeps_existing_data_unless_asked(spark):
    base = scratch()
    df = spark.createDataFrame([("a", "1")], "`Merchant Name` string, `Merchant ID` string")
    staging.write_staging({"merchant_dimension": df}, base)
    with pytest.raises(Exception):
        staging.write_staging({"merchant_dimension": df}, base)
    staging.write_staging({"merchant_dimension": df}, base, mode="overwrite")
    assert staging.read_staging_table(spark, base, "merchant_dimension").count() == 1


def _made_up_feed(spark, values):
    # Records made up for this test.
    rows = [(0, i, datetime(2024, 1, 2), "2024/01/02/03/a.json", v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "feed_partition int, feed_offset bigint, published_at timestamp, lake_path string, value string")


def test_quarantine_reasons_and_a_feed_without_bad_rows(spark):
    good = '{"Transaction ID": "t", "Transaction Date/Time": "2024-01-02 03:04:05", "Transaction Amount": "1.5"}'
    tab_only = good.replace('"t"', r'"\t"')
    folder = scratch()
    _made_up_feed(spark, [None, "", "  ", "[1]", tab_only, good]).write.parquet(f"{folder}/a/txn_feed.parquet")
    bad = {r["feed_offset"]: r["reason"] for r in feed.quarantine_bad_records(spark, f"{folder}/a").collect()}
    assert bad == {0: "null_value", 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "missing_id"}
    _made_up_feed(spark, [good]).write.parquet(f"{folder}/b/txn_feed.parquet")
    assert feed.quarantine_bad_records(spark, f"{folder}/b").count() == 0


def test_csv_records_with_many_columns_and_a_very_long_field(spark):
    from cardwatch.sources import csv_export
    header = ",".join([f"extra_{i}" for i in range(70)] + ["Transaction ID", "Transaction Notes"])
    notes = "x" * 1_000_000 + ' ""quoted"", end'
    lines = [("f", 1, header), ("f", 2, "," * 70 + f't1,"{notes}"')]
    row = csv_export.parse_source_csv(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).first()
    assert row["Transaction ID"] == "t1" and row["Transaction Notes"] == notes.replace('""', '"')


def test_current_transactions_keep_the_latest_record(spark):
    base = data_dir("odd")
    clean = feed.cleaned_rows(spark, base).where(F.trim("`Transaction ID`") != "")
    latest, records = {}, {}
    for r in clean.select("`Transaction ID`", "published_at", "feed_partition", "feed_offset", "lake_path").collect():
        latest[r[0]] = max(latest.get(r[0], r[1:]), r[1:])
        records[r[0]] = records.get(r[0], 0) + 1
    found = feed.current_transactions(spark, base).collect()
    assert {r["transaction_id"]: (r["published_at"], r["records"]) for r in found} == {
        k: (latest[k][0], n) for k, n in records.items()
    }


def test_key_audit_counts_what_joins_drop_and_multiply(spark):
    def table(column, values, kind="string"):
        return spark.createDataFrame([(v,) for v in values], f"`{column}` {kind}")

    fact = spark.createDataFrame(
        [("a", 1, "d", "f"), ("a", 1, None, "f"), ("", 2, "d", None), (None, 3, "e", "g")],
        "`Customer ID` string, `Merchant ID` int, Date_ID string, Fraud_ID_SK string",
    )
    customers = spark.createDataFrame(
        [("a", 7), ("a", 8), ("", None), (None, 7)], "`Customer ID` string, Location_ID_SK int"
    )
    found = star.audit_keys({
        "transaction_fact": fact, "customer_dimension": customers,
        "merchant_dimension": table("Merchant ID", [1, 2, 9], "int"), "date_dimension": table("Date_ID", []),
        "fraud_dimension": table("Fraud_ID_SK", ["f", "f", "g", None]),
        "location_dimension": table("Location_ID_SK", [7, 7, 7], "int"),
    })
    assert {r["relationship"]: tuple(r)[1:] for r in found.collect()} == {
        "fact-customer": (4, 1, 2, 1, 5),
        "fact-merchant": (4, 0, 3, 0, 3),
        "fact-date": (4, 1, 0, 0, 0),
        "fact-fraud": (4, 1, 2, 1, 5),
        "customer-location": (4, 1, 1, 1, 6),
    }
