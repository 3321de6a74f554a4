"""Customer velocity, versions in time, feature drift, frequency codes and reconciliation against plain restatements."""

import math
import random
from bisect import bisect_right
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.operators import dimensions, drift, encoding, ordered, reconcile, velocity
from cardwatch.plans import feed, training
from tests.conftest import data_dir

START = datetime(2024, 3, 1)


def test_velocity_equals_brute_force_with_a_very_active_customer(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        customer = "busy" if i % 2 else rng.choice(["a", "b", "c", None])
        time = START + timedelta(seconds=rng.randrange(5 * 86400) // 900 * 900, microseconds=rng.choice([0, 0, 1]))
        amount = rng.choice([None, float("nan"), round(rng.uniform(-50, 500), 2)])
        rows.append((f"t{i}", customer, None if i % 50 == 0 else time, amount, rng.choice([None, 1, 2, 3, 4])))
    names = "transaction_id string, customer_id string, transaction_date_time timestamp, transaction_amount double, merchant_id int"
    got = {r[0]: tuple(r)[1:] for r in velocity.customer_velocity(spark.createDataFrame(rows, names)).collect()}
    usable = [r for r in rows if r[1] is not None and r[2] is not None]
    assert len(got) == len(usable)
    for id_, customer, time, _, _ in usable:
        before = [r for r in usable if r[1] == customer and r[2] < time]
        recent = [r for r in before if r[2] >= time - timedelta(hours=24)]
        amount = sum((Decimal(str(r[3])) for r in recent if r[3] is not None and not math.isnan(r[3])), Decimal("0.00"))
        last = max((r[2] for r in before), default=None)
        assert got[id_] == (
            customer, time, len(recent), amount, len({r[4] for r in recent} - {None}),
            None if last is None else int((time - last).total_seconds()),
        )


def test_carry_forward_crosses_partitions(spark):
    rows = [("k", i, i if i % 97 == 5 else None) for i in range(400)] + [(None, i, None) for i in range(9)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(3)
    got = {(r["k"], r["o"]): r["out"] for r in ordered.carry_forward(df, ["k"], ["o"], "v", "out").collect()}
    seen = [i for i in range(400) if i % 97 == 5]
    for k, o, _ in rows:
        at = bisect_right(seen, o)
        assert got[k, o] == (seen[at - 1] if k and at else None)


def test_version_at_the_time_of_each_row(spark):
    def day(n):
        return START + timedelta(days=n)

    attributes = [c for c in dimensions.CUSTOMER_ATTRIBUTES if c not in dimensions.CUSTOMER_KEY]
    # The version that begins and ends on day 2 was never valid.
    versions = [("c", "gold", day(0), day(2), "old"), ("c", "gold", day(2), day(2), "never"), ("c", "gold", day(2), None, "new"),
                ("c", None, day(1), day(3), "plain")]
    history = spark.createDataFrame(versions, "customer_id string, card_type string, valid_from timestamp, valid_to timestamp, bank_name string")
    types = {name: kind for _, name, kind in schema.CUSTOMER_MAPPING}
    history = history.withColumns({a: F.lit(None).cast(types[a]) for a in attributes if a != "bank_name"})
    cases = [("c", "gold", day(1), "old"), ("c", "gold", day(2), "new"), ("c", "gold", day(9), "new"), ("c", "gold", day(-1), None),
             ("c", None, day(2), "plain"), ("c", None, day(3), None), ("d", "gold", day(1), None), (None, "gold", day(1), None),
             ("c", "gold", None, None), ("c", "gold", day(1), "old")]
    rows = spark.createDataFrame([(i, *c[:3]) for i, c in enumerate(cases)], "n int, customer_id string, card_type string, time timestamp")
    got = dimensions.version_at(rows, history, "time")
    assert got.columns == ["n", "customer_id", "card_type", "time", "valid_from", "valid_to", *attributes]
    assert {r["n"]: r["bank_name"] for r in got.collect()} == {i: c[3] for i, c in enumerate(cases)}


def test_versions_keep_every_labelled_row(spark):
    base = data_dir("odd")
    got = training.customer_version_at_transaction(spark, base)
    assert got.count() == training.labelled(spark, base).count()
    wrong = got.where("valid_from > transaction_time or valid_to <= transaction_time or (valid_from is null and bank_name is not null)")
    assert wrong.isEmpty() and not got.where("valid_from is not null").isEmpty()


def plain_drift(feature, history, live):
    history, live = ([v for v in side if v is not None and v == v and str(v).strip()] for side in (history, live))
    if not history or not live:
        return None
    a, b = Counter(history), Counter(live)
    if feature in drift.UNORDERED:
        return sum(abs(a[v] / len(history) - b[v] / len(live)) for v in a | b) / 2
    history, live = sorted(history), sorted(live)
    return max(abs(bisect_right(history, v) / len(history) - bisect_right(live, v) / len(live)) for v in a | b)


def test_drift_equals_sorted_comparison(spark):
    rng = random.Random(2)
    kinds = {f: "string" if f in drift.UNORDERED else "double" for f in schema.FEATURES}

    def side(n, mean):
        return [tuple(
            rng.choice([None, "", " ", "a", "A", "b", str(int(rng.gauss(mean, 2)))]) if kinds[f] == "string"
            else None if f == "minute" else rng.choice([None, float("nan"), -0.0, 0.0, rng.gauss(mean, 5), rng.gauss(mean, 5)])
            for f in schema.FEATURES
        ) for _ in range(n)]

    history, live = side(3000, 0), side(1000, 2)
    names = ", ".join(f"{f} {k}" for f, k in kinds.items())
    got = drift.feature_drift(spark.createDataFrame(history, names), spark.createDataFrame(live, names)).collect()
    assert {r["feature"] for r in got} == set(schema.FEATURES)
    for r in got:
        i = schema.FEATURES.index(r["feature"])
        expected = plain_drift(r["feature"], [h[i] for h in history], [x[i] for x in live])
        assert r["history_rows"] + r["history_missing"] == 3000 and r["feed_rows"] + r["feed_missing"] == 1000
        assert r["drift"] == expected if expected is None else math.isclose(r["drift"], expected, abs_tol=1e-12)


def test_drift_of_many_values(spark):
    rows = spark.range(200_000)
    none = {f: F.lit(None).cast("string" if f in drift.UNORDERED else "double") for f in schema.FEATURES}
    history = rows.select(*[v.alias(f) for f, v in (none | {"distance": F.col("id").cast("double")}).items()])
    live = rows.select(*[v.alias(f) for f, v in (none | {"distance": (F.col("id") + 50_000).cast("double")}).items()])
    assert math.isclose(drift.feature_drift(history, live).where("drift is not null").first()["drift"], 0.25)


def test_frequency_codes_equal_those_of_the_model(spark):
    base = data_dir("odd")
    inputs = training.fraud_model.model_input_from_labelled(training.labelled(spark, base))
    codes = encoding.learn_frequency_codes(inputs, schema.CATEGORICAL_FEATURES)
    fitted = training.fraud_model.fit_feature_stages(inputs)
    for feature, labels in zip(schema.CATEGORICAL_FEATURES, fitted.stages[-1].labelsArray, strict=True):
        own = codes.where(F.col("feature") == feature).orderBy("code").collect()
        assert [(r["value"], r["code"]) for r in own] == [(v, i) for i, v in enumerate(labels)]


def test_unknown_values_take_the_next_code(spark):
    learned = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), (None,)], "x string")
    codes = encoding.learn_frequency_codes(learned, ["x"])
    rows = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, None), (5, "B"), (5, "B")], "n int, x string")
    got = sorted(map(tuple, encoding.apply_frequency_codes(rows, codes, ["x"], ["n"]).collect()))
    assert got == [(1, 0.0), (2, 1.0), (3, 2.0), (4, 3.0), (5, 3.0), (5, 3.0)]


def test_frequency_index_keeps_its_codes(spark, tmp_path):
    base, path = data_dir("sf0.001"), str(tmp_path / "codes")
    first = training.frequency_index(spark, base, path)
    assert first.count() == spark.read.parquet(f"{base}/txn_feed.parquet").count()
    stored = spark.read.parquet(path).count()
    assert training.frequency_index(spark, base, path).exceptAll(first).isEmpty()
    assert spark.read.parquet(path).count() == stored


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(
        [(str(i), float("nan") if i % 7 == 0 else float(i), None if i % 5 == 0 else "x") for i in range(500)],
        "id string, amount double, note string",
    )


def test_reconcile_finds_each_kind_of_difference(spark, facts):
    assert reconcile.reconcile(facts, facts, "id").isEmpty()
    extra = spark.createDataFrame([("3", 3.0, "x"), ("4", 9.0, "x"), ("new", 1.0, None), (None, 1.0, None), (None, 1.0, None)], facts.schema)
    loaded = facts.where("id not in ('2', '4', '5')").unionByName(extra).unionByName(
        spark.createDataFrame([("5", 5.0, "x")], facts.schema))
    got = {r["id"]: tuple(r)[1:] for r in reconcile.reconcile(loaded, facts, "id").collect()}
    assert got == {
        "2": ("missing", 0, 0), "3": ("repeated", 2, 0), "4": ("changed", 1, 1), "5": ("changed", 1, 1),
        "new": ("unexpected", 1, 1), None: ("unexpected", 2, 2),
    }


def test_velocity_job_has_one_row_per_settled_transaction(spark):
    base = data_dir("odd")
    settled = feed.current_transactions(spark, base).where("customer_id is not null and transaction_date_time is not null")
    assert feed.customer_velocity(spark, base).count() == settled.count()
