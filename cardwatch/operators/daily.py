"""Daily fraud figures that follow new records and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.operators.reports import MONEY, money

FIGURES = ["transactions", "declined", "frauds", "fraud_amount"]
GROUP = ["transaction_date", "transaction_channel"]
RECORD = "id string, place struct<published_at:timestamp,feed_partition:int,feed_offset:bigint,lake_path:string>," \
    " row struct<transaction_date:date,transaction_channel:string,transactions:bigint,declined:bigint,frauds:bigint,fraud_amount:decimal(38,2)>"
SUMMARY = "transaction_date date, transaction_channel string, transactions bigint, declined bigint, frauds bigint," \
    " fraud_amount decimal(38,2), last_run int"


def latest_records(clean: DataFrame) -> DataFrame:
    """What the latest record of each transaction adds to the figures. Blank ids are left out."""
    fraud = F.coalesce("Fraud Flag", F.lit(False))
    amount = F.when(fraud, money(F.col("`Transaction Amount`")))
    row = F.struct(
        F.to_date(f"`{schema.TIMESTAMP}`").alias("transaction_date"), F.col("`Transaction Channel`").alias("transaction_channel"),
        F.lit(1).cast("bigint").alias("transactions"),
        F.coalesce(F.col("`Transaction Status`") == "Declined", F.lit(False)).cast("bigint").alias("declined"),
        fraud.cast("bigint").alias("frauds"), F.coalesce(amount, F.lit(0)).cast(MONEY).alias("fraud_amount"),
    )
    place = F.struct("published_at", "feed_partition", "feed_offset", "lake_path")
    return _latest(clean.where(F.col("`Transaction ID`").rlike(r"\S")).select(F.col("`Transaction ID`").alias("id"), place.alias("place"), row.alias("row")))


def _latest(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(F.max("place").alias("place"), F.max_by("row", "place").alias("row"))


def changes(new: DataFrame, known: DataFrame) -> DataFrame:
    """By how much the figures of each day and channel change when the `new` records join
    those `known` before. Only known records of the same transactions are looked at."""
    replaced = _latest(known.join(new.select("id"), "id", "left_semi")).select("id", F.col("place").alias("old_place"), F.col("row").alias("old"))
    later = new.join(replaced, "id", "left").where("old is null or place > old_place")
    added = later.select("row.*")
    taken = later.where("old is not null").select("old.*").select(*GROUP, *[(-F.col(c)).alias(c) for c in FIGURES])
    return added.unionByName(taken).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in FIGURES])


def changed_summary(summary: DataFrame, change: DataFrame, run: int) -> DataFrame:
    """The summary after a change. `last_run` is the run that last changed a row's figures;
    days and channels without transactions have no row."""
    moved = F.lit(False)
    for c in FIGURES:
        moved = moved | (F.col(c) != 0)
    change = change.where(moved).withColumn("last_run", F.lit(run))
    return summary.unionByName(change).groupBy(*GROUP).agg(
        F.sum("transactions").alias("transactions"), F.sum("declined").alias("declined"), F.sum("frauds").alias("frauds"),
        F.sum("fraud_amount").cast(MONEY).alias("fraud_amount"), F.max("last_run").cast("int").alias("last_run"),
    ).where("transactions > 0")
