"""Encodings and scalings of the training notebook, as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import session
from cardwatch.functions import casts, text
from cardwatch.operators import ordered

# The notebook's ten label-encoded columns (os and browser come from the device text).
LABEL_ENCODED = [
    "pos_entry_mode", "transaction_status", "income_bracket", "merchant_category_code_mcc",
    "merchant_rating", "transaction_type", "os", "browser", "transaction_notes", "response_time",
]

# The five standardised numeric columns.
SCALED = ["transaction_amount", "transaction_risk_score", "account_balance", "remaining_balance", "cardholder_age"]


def with_training_device_fields(df: DataFrame, device: str = "device_information") -> DataFrame:
    d = F.col(device)
    return df.withColumns({
        "os": text.device_field(d, "os", "training"),
        "browser": text.device_field(d, "browser", "training"),
    })


def label_encode(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Replace each value by its 0-based rank among the column's sorted distinct
    non-NULL values (text in binary order, numbers in numeric order); NULL gets
    the number of distinct values. Output columns are `<col>_code`.

    All columns' distinct values come from one pass: each row is unpivoted into
    (column, number, text) pairs, made distinct, and ranked per column by a
    range-partitioned running count, so a column with many distinct values is
    still spread over many tasks. Each column's code table is then joined back
    on the value; adaptive execution broadcasts the tables that are small.
    """
    types = dict(df.dtypes)
    numeric = {c for c in cols if types[c] not in ("string",)}
    pairs = F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("col"),
            (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if c in numeric else F.col(c)).alias("txt"),
        )
        for i, c in enumerate(cols)
    ]))
    values = df.select(pairs).where(F.col("num").isNotNull() | F.col("txt").isNotNull()).distinct()
    one = F.lit(1).cast("bigint")
    ranked = ordered.running_sums(values.withColumn("_order", F.struct("num", "txt")), "col", "_order", {"_n": one})
    # Read ten times below: computed once.
    codes = session.materialize(ranked.select("col", "num", "txt", (F.col("_n") - 1).cast("int").alias("code")))
    out = df.select(*[F.col(c) for c in keep], *[F.col(c) for c in cols])
    for i, c in enumerate(cols):
        table = codes.where(F.col("col") == i)
        size = table.agg(F.count(F.lit(1)).cast("int")).scalar()
        if c in numeric:
            table = table.select(F.col("num").alias(f"_v{i}"), F.col("code").alias(f"_c{i}"))
            match = F.col(c).cast("double") == F.col(f"_v{i}")
        else:
            table = table.select(F.col("txt").alias(f"_v{i}"), F.col("code").alias(f"_c{i}"))
            match = F.col(c) == F.col(f"_v{i}")
        out = out.join(table, match, "left").withColumn(f"{c}_code", F.coalesce(F.col(f"_c{i}"), size)).drop(f"_v{i}", f"_c{i}")
    return out.select(*keep, *[f"{c}_code" for c in cols])


def learn_frequency_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """A table (feature, value, code) of the values of text columns: each column's distinct
    non-NULL values numbered from 0, the most frequent first, ties in binary order.

    Values are counted and numbered over ranges and stay in the table, so a column may have
    any number of them.
    """
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])))
    counts = pairs.where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("n"))
    placed = counts.withColumn("_order", F.struct(-F.col("n"), "value"))
    ranked = ordered.running_sums(placed, "feature", "_order", {"_rank": F.lit(1).cast("bigint")})
    return ranked.select("feature", "value", (F.col("_rank") - 1).alias("code"))


def apply_frequency_codes(df: DataFrame, codes: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """`keep` and each column's code as `<col>_index`. NULL and values that are not in the
    table get the number of the column's values in it."""
    sizes = {r["feature"]: r["n"] for r in codes.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    out = df.select(*keep, *cols)
    for c in cols:
        table = codes.where(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        code = F.coalesce("_code", F.lit(sizes.get(c, 0))).cast("double")
        out = out.join(table, F.col(c) == F.col("_value"), "left").withColumn(f"{c}_index", code).drop("_value", "_code")
    return out.select(*keep, *[f"{c}_index" for c in cols])


def scale_population(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """z-scores with the population standard deviation (divisor n) over values that
    are neither NULL nor NaN; 0 when the deviation is 0; NULL or NaN stays NULL.

    Means and deviations come from one aggregate, evaluated once as a scalar
    subquery and broadcast.
    """
    stats = df.agg(*[
        F.struct(F.avg(casts.number_or_null(F.col(c))).alias("m"),
                 F.stddev_pop(casts.number_or_null(F.col(c))).alias("s")).alias(c)
        for c in cols
    ])
    packed = stats.select(F.struct(*[F.col(c) for c in cols])).scalar()
    z: dict[str, Column] = {}
    for c in cols:
        x = casts.number_or_null(F.col(c).cast("double"))
        m, s = packed[c]["m"], packed[c]["s"]
        z[f"{c}_z"] = F.when(x.isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise((x - m) / s)
    return df.select(*keep, *[v.alias(k) for k, v in z.items()])
