"""Spending alerts, customer rings, the dashboard table and the daily summary against plain restatements."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from cardwatch.operators import cleaning, rings, star
from cardwatch.sources import feed as feed_source

START = datetime(2024, 3, 1)


def feed_rows(rng, n):
    """Made-up records: (partition, offset, published, path, value) in order of publishing."""
    rows, time = [], START
    for i in range(n):
        time += timedelta(minutes=rng.choice([0, 1, 5, 30, 200]))
        record = {
            "Transaction ID": rng.choice([f"t{i}", f"t{i}", f"t{i // 9}", " "]), "Card Number": rng.choice(["1", "1", "2", "3", ""]),
            "Customer ID": rng.choice(["a", "b", "c", "d", "e", "f", "g"]), "Merchant ID": str(rng.randint(1, 4)),
            "Transaction Amount": rng.choice(["120.10", "333.33", "-50", "nan", "7"]), "Phone Number": rng.choice([f"p{i}", f"p{i}", "p0", " "]),
            "Fraud Flag": rng.choice(["true", "false", ""]), "Transaction Channel": rng.choice(["POS", "Online"]),
            "Transaction Status": rng.choice(["Declined", "['Declined']", "Approved"]), "Merchant Name": f"m{i}",
            "Transaction Date/Time": (time - timedelta(hours=rng.randint(0, 60))).strftime("%Y-%m-%d %H:%M:%S"),
            "Location_ID_SK": str(rng.randint(1, 5)), "City": f"c{i}", "Country": f"k{i}",
        }
        rows.append((i % 3, i, time, "x", json.dumps(record)))
        if i % 20 == 0:
            rows.append(rows[-1])
    return rows


def expected_alerts(rows):
    last_sent, cards, alerts = {}, {}, []
    for partition, offset, time, path, value in sorted(set(rows), key=lambda r: (r[2], r[0], r[1], r[3])):
        r = json.loads(value)
        id_, card = r["Transaction ID"], r["Card Number"]
        if not card or not id_.strip():
            continue
        repeated = id_ in last_sent and time - last_sent[id_] <= timedelta(days=7)
        last_sent[id_] = time
        if repeated:
            continue
        spree = cards.get(card)
        if not spree or time - spree["last"] > timedelta(hours=6):
            spree = cards[card] = {"n": 0, "sum": Decimal(0), "alerted": False}
        spree["last"] = time
        spree["n"] += 1
        spree["sum"] += Decimal(r["Transaction Amount"]) if r["Transaction Amount"] != "nan" else 0
        if spree["sum"] > 500 and not spree["alerted"]:
            spree["alerted"] = True
            alerts.append((id_, r["Customer ID"], int(r["Merchant ID"]), time, spree["n"], spree["sum"]))
    return alerts


def test_rings_follow_links_over_many_steps(spark):
    chain = [(f"c{i:03}", i // 2, f"p{(i + 1) // 2}", i == 7) for i in range(60)]
    rows = chain + [("x", None, " ", True), ("y", None, " ", None), ("z", None, None, False), ("z", 900, "p900", False), ("a", 900, None, True),
                    (None, 900, "p1", True)]
    clean = spark.createDataFrame(rows, "`Customer ID` string, `Card Number` bigint, `Phone Number` string, `Fraud Flag` boolean")
    got = {r[0]: tuple(r)[1:] for r in rings.customer_rings(clean.unionByName(clean)).collect()}
    expected = {c[0]: ("c000", 60, 1) for c in chain} | {"x": ("x", 1, 1), "y": ("y", 1, 0), "z": ("a", 2, 1), "a": ("a", 2, 1)}
    assert got == expected
    assert rings.customer_rings(clean.limit(0)).isEmpty()


def cleaned(spark, rows):
    rows = [(*r[:2], r[2].replace(tzinfo=timezone.utc), *r[3:]) for r in rows]
    return cleaning.clean_rows(feed_source.decode_feed_records(spark.createDataFrame(rows, feed_source.FEED_SCHEMA)))


def test_dashboard_rows_take_the_latest_values_of_their_keys(spark):
    rows = feed_rows(random.Random(5), 80)
    records = [json.loads(r[4]) for r in rows]
    merchant = {r["Merchant ID"]: r["Merchant Name"] for r in records}
    customer = {r["Customer ID"]: r for r in records}
    city = {r["Location_ID_SK"]: r["City"] for r in records}
    expected = Counter(
        (r["Transaction ID"], merchant[r["Merchant ID"]], customer[r["Customer ID"]]["Country"], city[customer[r["Customer ID"]]["Location_ID_SK"]])
        for r in records
    )
    # The last row has no keys at all.
    got = star.dashboard_table(cleaned(spark, [*rows, (0, 999, START, "x", None)]))
    assert Counter(map(tuple, got.select("transaction_id", "merchant_name", "country", "city").collect())) == expected + Counter([(None,) * 4])
