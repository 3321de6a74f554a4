"""How fast customers were spending just before each transaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators import ordered
from cardwatch.operators.reports import MONEY, money
from cardwatch.session import materialize

CUSTOMER, TIME = "customer_id", "transaction_time"


def customer_velocity(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """Per transaction: how many the customer made in the `hours` before it, their amount
    and different merchants, and the seconds since the latest one.

    `transactions` has transaction_id, customer_id, transaction_date_time, transaction_amount
    and merchant_id; rows without customer or time are left out. Transactions at the same
    instant do not count for each other.

    Nothing is gathered per customer. A transaction raises the customer's totals right
    after its own time and lowers them again when it is `hours` old; a merchant counts from
    a visit until the next one or until the visit is too old. Running sums over these
    changes, spread over ranges of time, give the totals at any moment.
    """
    rows = materialize(
        transactions.where(F.col(CUSTOMER).isNotNull() & F.col("transaction_date_time").isNotNull()).select(
            "transaction_id", CUSTOMER, F.col("transaction_date_time").alias(TIME),
            money(F.col("transaction_amount")).alias("amount"), "merchant_id",
        ),
        "velocity_rows",
    )
    instants = rows.groupBy(CUSTOMER, TIME).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("amount")
    )
    instants = materialize(ordered.neighbour_in_order(instants, [CUSTOMER], [TIME], TIME, "last_time"), "velocity_instants")
    visits = rows.where(F.col("merchant_id").isNotNull()).select(CUSTOMER, "merchant_id", TIME).distinct()
    visits = materialize(
        ordered.neighbour_in_order(visits, [CUSTOMER, "merchant_id"], [TIME], TIME, "next_time", following=True),
        "velocity_visits",
    )
    old = F.col(TIME) + F.make_interval(hours=F.lit(hours))
    nothing, none = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)

    def change(rows: DataFrame, at, n, amount, merchants, last=None) -> DataFrame:
        last = F.lit(None).cast("timestamp") if last is None else last
        return rows.select(
            CUSTOMER, at.alias(TIME), n.alias("n"), amount.cast(MONEY).alias("amount"), merchants.cast("bigint").alias("merchants"),
            last.alias("last_time"),
        )

    changes = reduce(DataFrame.unionByName, [
        change(instants, F.col(TIME), F.col("n"), F.col("amount"), nothing, F.col("last_time")),
        change(instants, old, -F.col("n"), -F.col("amount"), nothing),
        change(visits, F.col(TIME), nothing, none, F.lit(1)),
        change(visits, F.least(old, "next_time"), nothing, none, F.lit(-1)),
    ]).groupBy(CUSTOMER, TIME).agg(
        *[F.sum(c).alias(c) for c in ("n", "amount", "merchants")], F.max("last_time").alias("last_time")
    )
    totals = ordered.running_sums(changes, CUSTOMER, TIME, {f"all_{c}": F.col(c) for c in ("n", "amount", "merchants")})
    # What changes at an instant counts after it.
    return rows.select("transaction_id", CUSTOMER, TIME).join(totals, [CUSTOMER, TIME]).select(
        "transaction_id", CUSTOMER, TIME, (F.col("all_n") - F.col("n")).alias(f"count_{hours}h"),
        (F.col("all_amount") - F.col("amount")).cast(MONEY).alias(f"amount_{hours}h"),
        (F.col("all_merchants") - F.col("merchants")).alias(f"merchants_{hours}h"),
        F.floor((F.unix_micros(TIME) - F.unix_micros("last_time")) / 1_000_000).cast("bigint").alias("seconds_since_last"),
    )
