"""Comparing a loaded table with what it should hold."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets of keys that are compared by checksum; the table of those that differ is broadcast.
BUCKETS = 1 << 16


def _checksums(rows: DataFrame, side: str) -> DataFrame:
    """Per bucket the number of rows and two sums of row hashes; the order of rows plays no part."""
    columns = [F.col(c) for c in rows.columns if c != "bucket"]
    # NULL and a value next to it must not pass for each other.
    marks = [c.isNull() for c in columns]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *columns, *marks).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy("bucket").agg(F.struct(F.count("*"), *hashes).alias(side))


def reconcile(loaded: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Keys whose loaded rows are not exactly the one expected row, with status
    ('missing', 'unexpected', 'changed' or 'repeated'), loaded_rows and differing_rows.

    Both tables have the same columns; `expected` has one row per key. Null equals null and
    NaN equals NaN. Buckets of keys with equal checksums are done; only the others are
    compared row by row, so a correct warehouse costs one aggregation per side.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    loaded, expected = (side.withColumn("bucket", bucket) for side in (loaded, expected.select(*loaded.columns)))
    differ = _checksums(loaded, "l").join(_checksums(expected, "e"), "bucket", "full").where(
        ~F.col("l").eqNullSafe(F.col("e"))
    ).select("bucket")
    names = [c for c in loaded.columns if c != "bucket"]
    # Equal rows are counted first, so a row that was loaded very often stays small.
    counted = loaded.join(F.broadcast(differ), "bucket").groupBy(*names).agg(F.count("*").alias("n"))
    wanted = expected.join(F.broadcast(differ), "bucket").select(F.struct(*names).alias("wanted"))
    both = counted.join(wanted, F.col(key).eqNullSafe(F.col(f"wanted.{key}")), "full")
    equal = reduce(and_, [F.col(c).eqNullSafe(F.col(f"wanted.{c}")) for c in names]) & F.col("wanted").isNotNull()
    result = both.groupBy(F.coalesce(key, f"wanted.{key}").alias(key)).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("loaded_rows"),
        F.coalesce(F.sum(F.when(~equal, F.col("n"))), F.lit(0)).alias("differing_rows"),
        F.bool_or(F.col("wanted").isNotNull()).alias("expected"),
    )
    status = (
        F.when(F.col("loaded_rows") == 0, "missing").when(~F.col("expected"), "unexpected")
        .when(F.col("differing_rows") > 0, "changed").when(F.col("loaded_rows") > 1, "repeated")
    )
    return result.select(key, status.alias("status"), "loaded_rows", "differing_rows").where("status is not null")
