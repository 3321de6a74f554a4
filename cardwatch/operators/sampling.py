"""Class counts, class filters and exact, reproducible sampling of labelled rows.

Draws are exact in size (unlike `sample`/`sampleBy`/`randomSplit`, which are
Bernoulli and only approximate) and depend on the rows, the seed and the
parameters only, never on the partitioning. See `ordered` for how the cut-offs
avoid a global sort.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators import ordered

LABEL = "fraud_flag"
SEED = 42
# What the draws below call themselves when they hash rows.
DRAWS = ["split", "sample", "bootstrap"]


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per non-NULL label value, largest first."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(F.col(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("label").desc())
    )


def filter_class(df: DataFrame, value: bool, label: str = LABEL) -> DataFrame:
    """Rows whose label equals `value`; a NULL label belongs to neither class."""
    return df.where(F.col(label) == F.lit(value))


def sample_exact(df: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) rows without replacement."""
    return ordered.first_n(df, n, seed, "sample")


def bootstrap_exact(df: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Exactly n rows drawn uniformly with replacement (no rows from empty input).

    Identical rows are first collapsed with a count. The n draws are split over
    hash buckets by one multinomial draw over the bucket weights (a table of at
    most 2^18 rows), then inside each bucket over its distinct rows, seeded by
    the bucket; rows are finally expanded to their drawn counts in chunks.
    """
    data_cols = df.columns
    sel = [F.col(f"`{c}`") for c in data_cols]
    if n <= 0:
        return df.limit(0)
    hashed = ordered.with_hash_order(df, seed, "bootstrap").groupBy(
        *sel, ordered.H1, ordered.H2, ordered.BUCKET
    ).agg(F.count(F.lit(1)).alias(ordered.MULT))
    bucket_col, mult_col, h1_col, h2_col = ordered.BUCKET, ordered.MULT, ordered.H1, ordered.H2

    # Pandas functions capture plain values only, so tasks need nothing but numpy and pandas.
    def split_over_buckets(weights: pd.DataFrame) -> pd.DataFrame:
        weights = weights.sort_values(bucket_col)
        w = weights["w"].to_numpy(dtype=np.float64)
        draws = np.random.default_rng(seed).multinomial(n, w / w.sum()) if len(w) else np.zeros(0, np.int64)
        return pd.DataFrame({bucket_col: weights[bucket_col].to_numpy(), "_nb": draws.astype(np.int64)})

    def draw_in_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([h1_col, h2_col], kind="mergesort").reset_index(drop=True)
        bucket = int(pdf[bucket_col].iloc[0])
        nb = int(pdf["_nb"].iloc[0])
        m = pdf[mult_col].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([seed, bucket & 0xFFFFFFFF, (bucket >> 32) & 0xFFFFFFFF])
        pdf["_draws"] = rng.multinomial(nb, m / m.sum()).astype(np.int64)
        return pdf

    # One group holding at most 2^18 bucket weights.
    weights = hashed.groupBy(bucket_col).agg(F.sum(mult_col).alias("w"))
    per_bucket = weights.groupBy(F.lit(0).alias("_g")).applyInPandas(
        split_over_buckets, schema=f"{bucket_col} bigint, _nb bigint"
    )
    # Only hashes and counts pass through pandas, which would turn NaN into NULL; the
    # rows are joined back by their two hashes.
    with_nb = hashed.select(h1_col, h2_col, bucket_col, mult_col).join(per_bucket.where(F.col("_nb") > 0), bucket_col)
    out_schema = T.StructType(with_nb.schema.fields + [T.StructField("_draws", T.LongType())])
    draws = with_nb.groupBy(bucket_col).applyInPandas(draw_in_bucket, schema=out_schema)
    drawn = hashed.join(draws.select(h1_col, h2_col, "_draws").where("_draws > 0"), [h1_col, h2_col])
    return ordered.repeat_rows(drawn.select(*sel, ordered.H1, "_draws"), F.col("_draws")).select(*sel)


def balance_classes(df: DataFrame, label: str = LABEL, seed: int = SEED) -> DataFrame:
    """Both classes at min(fraud, non-fraud) rows.

    With more non-fraud rows: all fraud rows and an exact sample of as many
    non-fraud rows. Otherwise: as many fraud rows as there are non-fraud rows,
    drawn with replacement, and all non-fraud rows. Rows with a NULL label are
    left out.
    """
    counts = {r["label"]: r["rows"] for r in class_counts(df, label).collect()}
    f, g = counts.get(True, 0), counts.get(False, 0)
    fraud, normal = filter_class(df, True, label), filter_class(df, False, label)
    if g > f:
        return fraud.unionByName(sample_exact(normal, f, seed))
    return bootstrap_exact(fraud, g, seed).unionByName(normal)


def split_train_test(df: DataFrame, test_fraction: float = 0.2, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """Every row with a non-NULL label once, with `split` 'test' on exactly
    ceil(test_fraction * n) rows and 'train' on the rest; the choice ignores the label."""
    labelled = df.where(F.col(label).isNotNull())
    n = labelled.count()
    k = math.ceil(round(test_fraction * n, 9))
    marked = ordered.mark_first_n(labelled, k, seed, "split", "_test")
    return marked.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def preview(df: DataFrame, order_by: list, n: int = 5) -> DataFrame:
    """The first n rows in a given order (a top-n, not a global sort)."""
    return df.orderBy(*order_by).limit(n)
