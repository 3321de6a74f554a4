"""Cards whose spending in one spree goes above a limit, found piece by piece.

`settle` takes the payments of a stretch of time and what is remembered of the time before
it. However the payments are cut into stretches, the alerts are the same. Orders run over
ranges of (card, time), so that a very busy card is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators import ordered
from cardwatch.operators.reports import MONEY, money
from cardwatch.session import materialize

PLACE = ["published_at", "feed_partition", "feed_offset", "lake_path"]
PAYMENT = ["card", "transaction_id", "customer_id", "merchant_id", "amount"]

# Everything remembered is one table, so that it is replaced in one step. Its kinds of rows:
# "held" payments that are not settled yet; the "seen" transaction ids of the last days;
# the last payment of each "spree" that may go on; and the "clock", up to when all is settled.
MEMORY = (
    "kind string, card bigint, transaction_id string, customer_id string, merchant_id int, amount decimal(38,2),"
    " published_at timestamp, feed_partition int, feed_offset bigint, lake_path string, transactions bigint, alerted boolean"
)

LIMIT = 500
REPEATS_WITHIN = timedelta(days=7)
PAUSE = timedelta(hours=6)


def payments(clean: DataFrame) -> DataFrame:
    """Cleaned records with a card and a transaction id; amounts to the cent, 0 if missing."""
    return clean.where(F.col("`Card Number`").isNotNull() & F.col("`Transaction ID`").rlike(r"\S")).select(
        F.col("`Card Number`").alias("card"), F.col("`Transaction ID`").alias("transaction_id"),
        F.col("`Customer ID`").alias("customer_id"), F.col("`Merchant ID`").cast("int").alias("merchant_id"),
        F.coalesce(money(F.col("`Transaction Amount`")), F.lit(0).cast(MONEY)).alias("amount"), *PLACE,
    )


def clock(memory: DataFrame) -> datetime | None:
    """The time up to which payments are settled."""
    return memory.where("kind = 'clock'").agg(F.max("published_at")).first()[0]


def settle(memory: DataFrame, new: DataFrame, upto: datetime, limit: int = LIMIT) -> tuple[DataFrame, DataFrame]:
    """(alerts, next memory) after all payments published up to `upto` are settled.

    A payment does not count if its transaction id was published in the 7 days before it. A
    spree ends when a card rests for more than 6 hours. Each spree gives at most one alert,
    for the first payment with which its sum exceeds `limit`. `new` holds no payment from
    before the memory's clock.
    """
    upto = F.lit(upto)
    waiting = memory.where("kind = 'held'").select(*PAYMENT, *PLACE).unionByName(new)
    # Of rows at one place in the topic one stays, the same one in every run.
    waiting = materialize(
        waiting.groupBy(*PLACE).agg(F.min(F.struct(*PAYMENT)).alias("row")).select(F.lit("held").alias("kind"), "row.*", *PLACE),
        "waiting_payments",
    )
    ready = waiting.where(F.col("published_at") <= upto)

    seen = memory.where("kind = 'seen'").select("kind", *PAYMENT, *PLACE)
    sent = materialize(
        ordered.neighbour_in_order(ready.unionByName(seen), ["transaction_id"], PLACE, "published_at", "last_sent"), "sent_ids"
    )
    repeated = F.coalesce(F.col("published_at") <= F.col("last_sent") + F.lit(REPEATS_WITHIN), F.lit(False))
    counted = sent.where((F.col("kind") != "seen") & ~repeated).select(
        "kind", *PAYMENT, *PLACE, F.lit(1).cast("bigint").alias("transactions"), F.lit(False).alias("alerted")
    )

    rows = counted.unionByName(memory.where("kind = 'spree'").select(*counted.columns))
    rows = ordered.neighbour_in_order(rows, ["card"], PLACE, "published_at", "last_time").withColumn("place", F.struct(*PLACE))
    rows = ordered.running_sums(rows, "card", "place", {"all_n": F.col("transactions"), "all_amount": F.col("amount")})
    begins = F.col("last_time").isNull() | (F.col("published_at") > F.col("last_time") + F.lit(PAUSE))
    before = F.struct(
        "place", (F.col("all_n") - F.col("transactions")).alias("n"), (F.col("all_amount") - F.col("amount")).alias("amount"), "alerted"
    )
    rows = ordered.carry_forward(rows.withColumn("begin", F.when(begins, before)), ["card"], PLACE, "begin", "spree")
    rows = materialize(
        rows.select(
            "kind", "card", "transaction_id", "customer_id", "merchant_id", "published_at", "place", "spree",
            (F.col("all_n") - F.col("spree.n")).alias("transactions"),
            (F.col("all_amount") - F.col("spree.amount")).cast(MONEY).alias("amount"),
        ),
        "sprees",
    )
    by_spree = ["card", F.col("spree.place").alias("begin")]
    alert = F.struct("transaction_id", "customer_id", "merchant_id", "published_at", "transactions", "amount")
    exceeds = F.col("amount") > limit
    alerts = rows.where(exceeds & ~F.col("spree.alerted")).groupBy(*by_spree).agg(F.min_by(alert, "place").alias("alert")).select("alert.*")

    last = F.max_by(F.struct("published_at", "transactions", "amount"), "place")
    going_on = rows.groupBy(*by_spree).agg(last.alias("last"), F.max(F.col("spree.alerted") | exceeds).alias("alerted")).select(
        F.lit("spree").alias("kind"), "card", "last.*", "alerted"
    ).where(F.col("published_at") >= upto - F.lit(PAUSE))
    recent = sent.groupBy("transaction_id").agg(F.max("published_at").alias("published_at")).where(
        F.col("published_at") >= upto - F.lit(REPEATS_WITHIN)
    ).withColumn("kind", F.lit("seen"))
    now = new.sparkSession.range(1).select(F.lit("clock").alias("kind"), upto.alias("published_at"))
    parts = [empty_memory(new), waiting.where(F.col("published_at") > upto), recent, going_on, now]
    return alerts, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def empty_memory(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], MEMORY)
