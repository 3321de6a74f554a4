"""How far the model's features have moved between two sets of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.functions import casts, geo
from cardwatch.operators import ordered
from cardwatch.session import materialize

# Features whose values have no order.
UNORDERED = [*schema.CATEGORICAL_FEATURES, "recurring_transaction_flag"]


def raw_features(inputs: DataFrame, recurring: str) -> DataFrame:
    """Model input columns as the 17 features before coding and filling; `recurring` names
    the flag as recorded."""
    located = ~casts.is_missing_number("latitude") & ~casts.is_missing_number("longitude")
    special = {
        "recurring_transaction_flag": F.col(recurring).cast("string"),
        "distance": F.when(located, geo.haversine_km(F.col("latitude"), F.col("longitude"))),
    }
    return inputs.select(*[special.get(f, F.col(f)).alias(f) for f in schema.FEATURES])


def feature_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per feature: values and gaps on each side, and the drift from 0 to 1.

    Values are null, NaN or blank where missing. For unordered features drift is half the
    sum of the differences between the sides' shares of each value; for numbers it is the
    largest gap between the sides' distributions. It is null if a side has no values.

    Each side is reduced to counts per value first. The distributions are running sums of
    these over ranges of values, so no feature is sorted in one place.
    """
    def entry(number: int, feature: str) -> Column:
        text, value = F.lit(None).cast("string"), F.lit(None).cast("double")
        if feature in UNORDERED:
            text = F.when(F.col(feature).rlike(r"\S"), F.col(feature))
        else:
            value = casts.number_or_null(F.col(feature)).cast("double")
        return F.struct(F.lit(number).alias("number"), text.alias("text"), value.alias("value"))

    def entries(side: DataFrame, is_history: int) -> DataFrame:
        found = side.select(F.inline(F.array(*[entry(i, f) for i, f in enumerate(schema.FEATURES)])))
        return found.withColumns({"history": F.lit(is_history), "feed": F.lit(1 - is_history)})

    counts = materialize(
        entries(history, 1).unionByName(entries(feed, 0)).groupBy("number", "text", "value").agg(
            F.sum("history").alias("history"), F.sum("feed").alias("feed")
        ),
        "feature_counts",
    )
    missing = F.col("text").isNull() & F.col("value").isNull()
    # One row per feature.
    totals = counts.groupBy("number").agg(*[
        F.coalesce(F.sum(F.when(rows, F.col(side))), F.lit(0)).alias(f"{side}_{name}")
        for name, rows in (("rows", ~missing), ("missing", missing)) for side in ("history", "feed")
    ])
    found = counts.where(~missing)

    def gap(history: str, feed: str) -> Column:
        return F.abs(F.try_divide(history, "history_rows") - F.try_divide(feed, "feed_rows"))

    unordered = found.where("text is not null").join(F.broadcast(totals), "number").groupBy("number").agg(
        (F.sum(gap("history", "feed")) / 2).alias("drift")
    )
    running = ordered.running_sums(
        found.where("value is not null"), "number", "value", {"history_upto": F.col("history"), "feed_upto": F.col("feed")}
    )
    numbers = running.join(F.broadcast(totals), "number").groupBy("number").agg(
        F.max(gap("history_upto", "feed_upto")).alias("drift")
    )
    features = history.sparkSession.createDataFrame(list(enumerate(schema.FEATURES)), "number int, feature string")
    counted = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("history_rows", "feed_rows", "history_missing", "feed_missing")]
    return features.join(totals, "number", "left").join(unordered.unionByName(numbers), "number", "left").select(
        "feature", *counted, F.when((F.col("history_rows") > 0) & (F.col("feed_rows") > 0), F.col("drift")).alias("drift")
    )
