"""Jobs whose result is not fixed, checked by their defining properties on the
test tables: approximations against exact values, draws by size and membership."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import exports, feed, training
from tests.conftest import data_dir
from tests.test_functions import vincenty_to_origin

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_customers_within_ten_percent(spark, folder):
    base = data_dir(folder)
    approx = {r["merchant_id"]: r["customers"] for r in feed.approx_distinct_customers_per_merchant(spark, base).collect()}
    clean = feed.cleaned_rows(spark, base).where(F.col("`Merchant ID`").isNotNull())
    exact = {r[0]: r[1] for r in clean.groupBy("`Merchant ID`").agg(F.countDistinct("`Customer ID`")).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.1 * n, (m, approx[m], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_within_one_percent(spark, folder):
    base = data_dir(folder)
    out = feed.approx_amount_quantiles_by_channel(spark, base).collect()
    clean = feed.cleaned_rows(spark, base)
    amount = F.col("`Transaction Amount`")
    rows = clean.where(amount.isNotNull() & ~F.isnan(amount)).select("`Transaction Channel`", amount).collect()
    by_channel = {}
    for ch, a in rows:
        by_channel.setdefault(ch, []).append(a)
    assert {r["channel"] for r in out} == set(by_channel)
    for r in out:
        values = sorted(by_channel[r["channel"]])
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["channel"], q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_draws_and_split(spark, folder):
    base = data_dir(folder)
    labelled = spark.read.parquet(f"{base}/labelled_txns.parquet")
    fraud = labelled.where("fraud_flag").count()
    normal = labelled.where("NOT fraud_flag").count()
    sample = training.sample_exact(spark, base)
    assert sample.count() == min(fraud, normal)
    assert sample.where("NOT fraud_flag").count() == sample.count()
    boot = training.bootstrap_exact(spark, base)
    assert boot.count() == (normal if fraud else 0)
    fraud_ids = Counter(r[0] for r in labelled.where("fraud_flag").select("transaction_id").collect())
    assert {r[0] for r in boot.select("transaction_id").collect()} <= set(fraud_ids)
    balanced = training.balance_classes(spark, base)
    counts = {r[0]: r[1] for r in balanced.groupBy("fraud_flag").count().collect()}
    assert counts[True] == counts[False] == min(fraud, normal)
    split = training.split_train_test(spark, base)
    n = fraud + normal
    assert split.count() == n
    assert split.where("split = 'test'").count() == math.ceil(0.2 * n)


def test_preview_rows_are_the_first_five(spark):
    base = data_dir("odd")
    got = [r["transaction_id"] for r in training.preview_rows(spark, base).collect()]
    ids = sorted(r[0] for r in spark.read.parquet(f"{base}/labelled_txns.parquet").select("transaction_id").collect())
    assert got == ids[:5]


def test_geodesic_on_labelled_rows(spark):
    rows = training.geodesic_distance_km(spark, data_dir("sf0.01")).collect()
    for r in rows:
        lat, lon, d = r["latitude"], r["longitude"], r["distance_km"]
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            assert d == 0.0
        elif abs(lat) > 90:
            assert d is None
        elif abs(abs(lon) - 180) > 1:
            exact = vincenty_to_origin(lat, lon)
            assert abs(d - exact) <= max(0.003 * exact, 0.01)


def test_location_key_same_text_same_key(spark):
    from cardwatch.functions import keys
    decoded = feed.decode_feed_records(spark, data_dir("odd"))
    parts = [F.col("`Customer ID`"), F.col("Address"), F.col("City"), F.col("Country")]

    def keyed(df):
        return df.select(F.concat_ws("_", *parts).alias("t"), keys.location_key(*parts).alias("k"))

    a = keyed(decoded.repartition(5)).distinct()
    b = keyed(decoded.coalesce(1)).distinct()
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("t").count().where("count > 1").count() == 0
    assert a.where("k < 0 OR k IS NULL").count() == 0


def test_published_records_parse_back_to_cells(spark):
    import json
    base = data_dir("sf0.01")
    records = exports.parse_source_csv(spark, base)
    lines = spark.read.parquet(f"{base}/source_csv_lines.parquet")
    files = lines.select("file_name").distinct().count()
    # Every line belongs to exactly one record; headers are not records.
    assert records.count() > 0 and records.select("file_name").distinct().count() == files
    encoded = exports.encode_json_records(spark, base).join(records, ["file_name", "record_no"])
    for r in encoded.collect():
        obj = json.loads(r["value"])
        assert all(obj.get(h) == r[h] for h in obj)


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_records_match_a_whole_file_parse(spark, folder):
    import csv
    import io
    from cardwatch import schema

    base = data_dir(folder)
    lines = spark.read.parquet(f"{base}/source_csv_lines.parquet").dropDuplicates(["file_name", "line_no"]).collect()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    expected = {}
    for name, rows in files.items():
        text = "\n".join(line for _, line in sorted(rows))
        parsed = [rec for rec in csv.reader(io.StringIO(text, newline=""))]
        header, records = parsed[0], [rec for rec in parsed[1:] if rec]
        for i, rec in enumerate(records, start=1):
            cells = dict(zip(header, rec))
            expected[(name, i)] = tuple(cells.get(h) for h in schema.SOURCE_HEADERS)
    got = {(r["file_name"], r["record_no"]): tuple(r[h] for h in schema.SOURCE_HEADERS)
           for r in exports.parse_source_csv(spark, base).collect()}
    assert got == expected
