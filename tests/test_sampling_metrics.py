"""Exact sampling, splits, metrics and encodings on small hand-made tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import encoding, metrics, ordered, sampling


def labelled(spark, fraud, normal, dup=0):
    rows = [(f"F{i}", True, float(i)) for i in range(fraud)] + [(f"N{i}", False, float(i)) for i in range(normal)]
    rows += [("D", False, 1.0)] * dup + [("L", None, 0.0)]
    return spark.createDataFrame(rows, "transaction_id string, fraud_flag boolean, amount double")


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fraud,normal,expected", [(2, 8, 2), (8, 2, 2), (3, 3, 3)])
def test_balance_classes(spark, fraud, normal, expected):
    out = sampling.balance_classes(labelled(spark, fraud, normal))
    counts = {r["fraud_flag"]: r["count"] for r in out.groupBy("fraud_flag").count().collect()}
    assert counts == {True: expected, False: expected}


def test_sample_exact_size_and_partition_independence(spark):
    df = labelled(spark, 0, 500, dup=40)
    a = sampling.sample_exact(df.repartition(7), 123, seed=42)
    b = sampling.sample_exact(df.coalesce(1), 123, seed=42)
    assert a.count() == 123
    assert multiset(a) == multiset(b)
    # Every drawn row exists in the input as often as it is drawn, at most.
    source = {}
    for r in df.collect():
        source[tuple(r)] = source.get(tuple(r), 0) + 1
    for row, n in Counter(tuple(r) for r in a.collect()).items():
        assert n <= source[row]


def test_sample_more_than_available_returns_all(spark):
    df = labelled(spark, 0, 5)
    assert sampling.sample_exact(df, 100).count() == df.count()


def test_bootstrap_exact(spark):
    df = labelled(spark, 6, 0).where("fraud_flag")
    out = sampling.bootstrap_exact(df.repartition(3), 50, seed=42)
    again = sampling.bootstrap_exact(df.coalesce(1), 50, seed=42)
    assert out.count() == 50
    assert multiset(out) == multiset(again)
    assert set(multiset(out)) <= set(multiset(df))
    assert sampling.bootstrap_exact(df.limit(0), 5).count() == 0


def test_split_train_test_exact_and_disjoint(spark):
    df = labelled(spark, 3, 8)  # 11 labelled rows plus one without a label
    out = sampling.split_train_test(df)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 3}
    assert sorted(r["transaction_id"] for r in out.collect()) == sorted(f"F{i}" for i in range(3)) + sorted(f"N{i}" for i in range(8))


def test_mark_first_n_with_duplicates_in_cut_bucket(spark):
    rows = [("same", 1)] * 30 + [(f"x{i}", i) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, v int")
    for n in (0, 1, 15, 29, 35, 40, 45):
        marked = ordered.mark_first_n(df, n, 42, "t", "pick")
        assert marked.count() == 40
        assert marked.where("pick").count() == min(n, 40)


def test_confusion_and_metrics_example(spark):
    rows = [(0, 0)] * 4 + [(0, 1)] * 1 + [(1, 0)] * 2 + [(1, 1)] * 3
    df = spark.createDataFrame(rows, "actual int, predicted int")
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 4, (0, 1): 1, (1, 0): 2, (1, 1): 3}
    m = metrics.classification_metrics(df).first()
    assert (m["accuracy"], m["precision"], m["recall"]) == pytest.approx((0.7, 0.75, 0.6))
    assert m["f1"] == pytest.approx(0.6667, abs=1e-4)


def test_precision_without_positive_predictions_is_zero_and_empty_accuracy_null(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "actual int, predicted int")
    assert metrics.classification_metrics(df).first()["precision"] == 0.0
    empty = df.limit(0)
    assert metrics.classification_metrics(empty).first()["accuracy"] is None
    assert metrics.confusion_matrix(empty).count() == 4


def test_roc_auc_matches_pairwise_count(spark):
    import random
    random.seed(3)
    rows = [(random.randint(0, 1), float(random.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "actual int, score double")
    got = metrics.roc_auc(df.repartition(5)).first()
    pos = [s for a, s in rows if a == 1]
    neg = [s for a, s in rows if a == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    assert metrics.roc_auc(df.where("actual = 1")).first()["auc"] is None


def test_label_encode_example(spark):
    df = spark.createDataFrame([("1", "b", 2.0), ("2", "c", 10.0), ("3", "c", 2.0), ("4", "a", None), ("5", None, 10.0)],
                               "transaction_id string, t string, n double")
    out = {r["transaction_id"]: (r["t_code"], r["n_code"]) for r in encoding.label_encode(df, ["t", "n"], ["transaction_id"]).collect()}
    assert out == {"1": (1, 0), "2": (2, 1), "3": (2, 0), "4": (0, 2), "5": (3, 1)}


def test_scale_population_example(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0), ("d", None, float("nan"))], "transaction_id string, x double, y double")
    out = {r["transaction_id"]: (r["x_z"], r["y_z"]) for r in encoding.scale_population(df, ["x", "y"], ["transaction_id"]).collect()}
    assert out["a"][0] == pytest.approx(-1.2247, abs=1e-4) and out["b"][0] == pytest.approx(0.0)
    assert out["c"] == (pytest.approx(1.2247, abs=1e-4), 0.0)
    assert out["d"] == (None, None)


def test_running_sums_across_partitions(spark):
    rows = [("f1", i, i % 3) for i in range(1, 200)] + [("f2", i, 1) for i in range(1, 20)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    out = ordered.running_sums(df, "g", "o", {"s": F.col("v")}).collect()
    expected = {}
    for g in ("f1", "f2"):
        total = 0
        for _, o, v in sorted(r for r in rows if r[0] == g):
            total += v
            expected[(g, o)] = total
    assert {(r["g"], r["o"]): r["s"] for r in out} == expected


def test_distinct_rank(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "a", None, "B"]], "v string")
    got = {r["value"]: r["rank"] for r in ordered.distinct_rank(df, "v").collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "c": 3}


def test_neighbour_in_order_matches_window_lag_and_lead(spark):
    from pyspark.sql.window import Window
    import random
    random.seed(5)
    # One hot key holding most rows, NULL keys, and ties in the order column.
    rows = [("hot" if random.random() < 0.7 else random.choice(["a", "b", None]), random.randint(0, 50), i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    order = ["t", "v"]
    got = ordered.neighbour_in_order(df, ["k"], order, "v", "prev")
    got = ordered.neighbour_in_order(got, ["k"], order, "v", "next", following=True)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("prev", F.lag("v").over(w)).withColumn("next", F.lead("v").over(w))
    def rows_of(frame):
        return sorted((str(r[0]),) + tuple(r[1:]) for r in frame.select("k", "t", "v", "prev", "next").collect())
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_and_areas_on_many_values(spark, reuse):
    """Enough distinct values for sampled range boundaries to differ between scans."""
    import numpy as np
    from cardwatch.operators import encoding, metrics

    n = 200_000
    rows = spark.range(n).select(
        "id", (F.xxhash64("id") % 1_000_003).cast("double").alias("number"), F.hex(F.xxhash64("id", F.lit(1))).alias("text"),
        (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(3)) == 0).cast("int").alias("actual"),
    )
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        codes = encoding.label_encode(rows, ["number", "text"], ["id"]).toPandas().sort_values("id")
        auc = metrics.roc_auc(rows, "actual", "number").first()["auc"]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = rows.toPandas().sort_values("id")
    for name in ("number", "text"):
        assert (codes[f"{name}_code"].to_numpy() == np.unique(want[name], return_inverse=True)[1]).all()
    ranks = want["number"].rank().to_numpy()
    positive = want["actual"].to_numpy() == 1
    p, q = positive.sum(), n - positive.sum()
    assert auc == pytest.approx((ranks[positive].sum() - p * (p + 1) / 2) / (p * q), abs=1e-9)


def test_bootstrap_returns_rows_unchanged(spark):
    rows = spark.createDataFrame(
        [(1, float("nan"), None), (2**60 + 1, None, "a"), (3, 0.5, "")], "k bigint, x double, s string")
    drawn = sampling.bootstrap_exact(rows, 50)
    key = F.struct("k", F.coalesce(F.col("x").cast("string"), F.lit("null")), F.coalesce("s", F.lit("null")))
    assert drawn.count() == 50
    assert {tuple(r[0]) for r in drawn.select(key).collect()} <= {tuple(r[0]) for r in rows.select(key).collect()}


@pytest.mark.parametrize("fraud_is_rare", [True, False])
def test_draws_from_stored_hashes_are_those_from_whole_rows(spark, fraud_is_rare):
    # With repeated rows and missing values.
    rows = [(f"T{i % 70}", None if i % 5 == 0 else f"n{i % 7}", (i % 70 % 3 == 0) == fraud_is_rare) for i in range(140)]
    whole = spark.createDataFrame(rows, "transaction_id string, note string, fraud_flag boolean")
    narrow = ordered.with_row_hashes(whole, sampling.SEED, sampling.DRAWS).drop("note")

    def drawn(df):
        split = sampling.split_train_test(df)
        train = sampling.balance_classes(split.where("split = 'train'").drop("split"))
        return [sorted(map(tuple, part.select("transaction_id", "fraud_flag").collect())) for part in (split.where("split = 'test'"), train)]

    assert drawn(narrow) == drawn(whole)
    # The hash is that of the separate columns.
    flat = F.xxhash64(F.lit(7), F.lit("x"), *[p for c in whole.columns for p in (F.col(c), F.col(c).isNull())])
    assert whole.where(flat != ordered.row_hash([F.col(c) for c in whole.columns], 7, "x")).isEmpty()
