"""Landing the topic, loading new staged files, completing keys and publishing CSV files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.operators import dimensions, star
from cardwatch.plans import exports, feed
from cardwatch.sources import csv_export, staging, warehouse
from tests.conftest import data_dir


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def fact_count(spark, target):
    return target.read(spark, "transaction_fact_table").groupBy("load_run").count().collect()


def test_batches_need_a_target_that_can_replace_them(spark):
    with pytest.raises(ValueError):
        warehouse.WarehouseTarget(kind="jdbc").replace_batch(spark.range(1), "date_dimension", 0)


def test_staging_versions_change_together(spark, tmp_path):
    def tables(n):
        return {t: spark.createDataFrame([(str(n),) * len(cols)], [f"`{c}`".strip("`") for c in cols]) for t, cols in schema.STAR_TABLES.items()}

    base = str(tmp_path / "staging")
    staging.replace_staging(tables(1), base)
    second = staging.replace_staging(tables(2), base)
    # A third version without its fact table was never finished.
    third = {t: df for t, df in tables(3).items() if t != "transaction_fact"}
    staging.write_staging(third, os.path.join(base, "version=3"))
    assert staging.current_staging(spark, base) == second
    assert {df.first()[0] for df in staging.read_staging(spark, base).values()} == {"2"}


def test_missing_keys_are_completed(spark, tmp_path):
    names = ["Transaction ID", "Merchant Name", "Merchant ID", "Date_ID", "Location_ID_SK", "Fraud_ID_SK"]
    types = "`Transaction ID` string, `Merchant Name` string, `Merchant ID` int, Date_ID string, Location_ID_SK int, Fraud_ID_SK string"
    rows = [("t1", "Shop", 5, "202401010000", 3, "70"), ("t2", "Shop", None, "", None, None), ("t2", "New", None, None, 4, " "),
            ("t3", None, None, None, 4, None), (None, "Shop", 8, "x", 4, None), (None, "Shop", 8, "x", 4, "")]
    clean = spark.createDataFrame(rows, types).withColumns({
        schema.TIMESTAMP: F.when(F.col("`Transaction ID`") != "t3", F.to_timestamp(F.lit("2024-02-03 04:05:06"))),
        "Customer ID": F.lit("c"), "Address": F.lit("a"), "City": F.lit("b"), "Country": F.lit("d"),
    })
    merchants = spark.createDataFrame([(5, "Shop", None), (9, "Other", None)], "merchant_id bigint, merchant_name string, loaded_at timestamp")
    folder = str(tmp_path / "keys")
    got = dimensions.complete_keys(clean, merchants, folder).select(*[f"`{n}`" for n in names]).collect()
    keyed = {(r[0], r[1]): tuple(r)[2:] for r in got}
    assert len(got) == len(rows)
    assert keyed["t1", "Shop"] == (5, "202401010000", 3, "70")
    assert keyed["t2", "Shop"][:2] == (5, "202402030405") and keyed["t2", "Shop"][2] >= 0
    assert keyed["t2", "New"][:3] == (10, "202402030405", 4)
    assert keyed["t3", None][:3] == (None, None, 4)
    fraud = {id_: {r[5] for r in got if r[0] == id_} for id_ in ("t2", "t3", None)}
    assert all(len(keys) == 1 for keys in fraud.values()) and len(set().union(*fraud.values())) == 3
    # Later runs give the same transactions the same keys.
    more = clean.unionByName(clean.where("`Transaction ID` = 't3'").withColumn("Transaction ID", F.lit("t0")))
    again = dimensions.complete_keys(more, merchants, folder).select("`Transaction ID`", "Fraud_ID_SK").distinct().collect()
    found = {r[0]: r[1] for r in again if r[0] != "t1"}
    assert {k: {found[k]} for k in fraud} == fraud and len(set(found.values())) == 4


def test_staged_star_with_keys(spark, tmp_path):
    base, target = data_dir("odd"), str(tmp_path / "star")
    for _ in range(2):
        facts = feed.stage_star_with_keys(spark, base, target)
    clean = feed.clean_transactions(spark, base)
    assert facts.count() == clean.count() == staging.read_staging_table(spark, target, "transaction_fact").count()
    assert facts.where("date_id is null").count() == clean.where(f"`{schema.TIMESTAMP}` is null and Date_ID is null").count()
    assert facts.where("fraud_id_sk is null or location_id_sk is null").isEmpty()


def test_csv_files_are_read_in_splits(spark, tmp_path):
    """Records keep their order and their quoted line breaks however a file is split."""
    folder = tmp_path / "exports"
    (folder / "2024 é+%").mkdir(parents=True)
    head = '"Transaction ID","Transaction Notes",Currency\n'
    notes = ["plain", "two\nlines", 'a ""quoted"" word', "", "x,y\n\nz"]
    large = head + "".join(f'T{i},"{notes[i % 5]}",EUR\n' for i in range(4000))
    (folder / "large.csv").write_text(large, "utf-8")
    (folder / "2024 é+%" / "small.csv").write_text(head + "S1,é,\n", "utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csv_export.read_csv_lines(spark, str(folder))
        assert lines.select("file_name", "line_no").distinct().count() == lines.count() == large.count("\n") + 2
        sent = exports.publish_csv_files(spark, str(folder), topic_root=str(tmp_path / "topic")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r["file_name"], (v := json.loads(r["value"]))["Transaction ID"]): (v["Transaction Notes"], v["Currency"]) for r in sent}
    expected = {("large.csv", f"T{i}"): (notes[i % 5].replace('""', '"'), "EUR") for i in range(4000)}
    assert len(sent) == 4001 and got == expected | {("2024 é+%/small.csv", "S1"): ("é", "")}
