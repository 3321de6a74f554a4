"""Binary classification metrics with fraud (1) as the positive class.

Confusion counts and the four ratio metrics come from one aggregation. The ROC
area is exact (every threshold, ties counted one half) and distributed: scores
are reduced to distinct values with class counts, range-partitioned, and the
negatives below each score are a per-partition running sum plus the totals of
earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.operators.ordered import range_labelled


def rule_predictions(labelled: DataFrame, threshold: float = 0.5, label: str = "fraud_flag",
                     score: str = "transaction_risk_score") -> DataFrame:
    """Stand-in predictions: 1 when the risk score is at least `threshold` (NULL or
    NaN score gives 0); actual is 1 for fraud. Rows with a NULL label are left out."""
    s = F.col(score)
    predicted = F.when(s.isNotNull() & ~F.isnan(s) & (s >= threshold), F.lit(1)).otherwise(F.lit(0))
    return labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("int").alias("actual"), predicted.alias("predicted"), s.alias("score")
    )


def _counts(df: DataFrame, actual: str, predicted: str) -> list[Column]:
    a, p = F.col(actual), F.col(predicted)
    return [
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    ]


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row per (actual, predicted) cell, all four present even when zero."""
    totals = df.agg(*_counts(df, actual, predicted))
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )
    return totals.select(F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """tp, fp, fn, tn, accuracy, precision, recall and F1 in one row. A metric whose
    divisor is 0 is 0, except accuracy, which is NULL on empty input."""
    totals = df.agg(*_counts(df, actual, predicted))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return totals.select(
        "tp", "fp", "fn", "tn",
        F.try_divide((tp + tn).cast("double"), n.cast("double")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(df: DataFrame, actual: str = "actual", score: str = "score") -> DataFrame:
    """One row: positives, negatives and the exact area under the ROC curve.

    Rows with a NULL or NaN score are left out; auc is NULL when a class is empty.
    """
    s = F.col(score).cast("double")
    scored = df.where(F.col(actual).isNotNull() & s.isNotNull() & ~F.isnan(s))
    per_score = scored.groupBy(s.alias("s")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg")
    )
    ranged = range_labelled(per_score, "s")
    below_local = F.coalesce(
        F.sum("neg").over(Window.partitionBy("_pid").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    local = ranged.withColumn("_below", below_local)
    sizes = ranged.groupBy("_pid").agg(F.sum("neg").alias("_neg"))
    offsets = sizes.select("_pid", F.coalesce(
        F.sum("_neg").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_off"))
    # One row per partition: a bounded broadcast.
    joined = local.join(F.broadcast(offsets), "_pid")
    wins = F.col("pos").cast("double") * ((F.col("_off") + F.col("_below")).cast("double") + 0.5 * F.col("neg"))
    summary = joined.agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    return summary.select(
        F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("bigint")).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
    )
