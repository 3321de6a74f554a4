"""Groups of customers who share cards or phone numbers, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import discard, materialize


def smallest_connected(links: DataFrame) -> DataFrame:
    """id and root, the smallest id connected with it, for every id in `links` (a, b) that
    is not a root itself.

    Links are turned into stars around the smallest ids: in turn, the larger and the smaller
    neighbours of every id are linked to the smallest one instead. The number of links never
    grows, and long chains shrink by a factor in every turn.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while before != (now := state(links)):
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = materialize(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        turned = materialize(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        discard(links, larger)
        links = turned
    return links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def customer_rings(clean: DataFrame) -> DataFrame:
    """Per customer: ring_id (the ring's smallest customer), and how many customers and how
    many with a fraud the ring has. A customer who shares nothing is a ring of one.

    A card or phone number links its customers to the smallest of them only, so a number
    that very many customers give makes as many links as it has customers, not pairs.
    """
    rows = materialize(
        clean.where(F.col("`Customer ID`").isNotNull()).groupBy(
            F.col("`Customer ID`").alias("customer_id"), F.col("`Card Number`").cast("string").alias("card"),
            F.when(F.col("`Phone Number`").rlike(r"\S"), F.col("`Phone Number`")).alias("phone"),
        ).agg(F.max(F.coalesce("Fraud Flag", F.lit(False))).alias("fraud")),
        "customer_marks",
    )
    marks = rows.select("customer_id", F.explode(F.create_map(F.lit("card"), "card", F.lit("phone"), "phone")).alias("kind", "mark")).where(
        "mark is not null"
    ).distinct()
    first = marks.groupBy("kind", "mark").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).where("b < last")
    roots = smallest_connected(marks.join(first, ["kind", "mark"]).select(F.col("customer_id").alias("a"), "b"))
    customers = rows.groupBy("customer_id").agg(F.max("fraud").alias("fraud"))
    placed = materialize(
        customers.join(roots, F.col("customer_id") == F.col("id"), "left").select(
            "customer_id", F.coalesce("root", "customer_id").alias("ring_id"), "fraud"
        ),
        "ring_members",
    )
    rings = placed.groupBy("ring_id").agg(F.count("*").alias("ring_customers"), F.count_if("fraud").alias("ring_fraud_customers"))
    return placed.join(rings, "ring_id").select("customer_id", "ring_id", "ring_customers", "ring_fraud_customers")
