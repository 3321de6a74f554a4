"""Exact, partition-independent row orders without a global sort.

A global `row_number()` runs in one task. These helpers order rows by a seeded
hash of their content instead and work bucket by bucket: the top bits of the
hash split rows into 2^18 ordered buckets whose sizes are counted in one
aggregate (a small table). Only the one bucket that straddles a cut-off is
ranked, and within it identical rows are first collapsed with a count, so even a
value repeated on a third of all rows never lands in one task as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.session import materialize

BUCKET_BITS = 18
H1, H2, BUCKET, MULT = "_h1", "_h2", "_bucket", "_mult"
# First part of the names of hashes that are kept with the rows.
STORED = "_row_hash_"

# Rows per chunk when a collapsed row is expanded back into copies.
REPEAT_CHUNK = 4096


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def range_labelled(df: DataFrame, *cols: str | Column) -> DataFrame:
    """`df` range-partitioned by `cols`, with each row's partition in `_pid`.

    The labelled rows are stored: range boundaries are sampled, so two readers of an
    unstored result could see different labels.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(partitions, *cols).withColumn("_pid", F.spark_partition_id()), "ranges")


def row_hash(cols: list[Column], seed: int, salt: str) -> Column:
    """Seeded 64-bit hash of a row's values, null-aware (NULL and '' differ by position)."""
    parts: list[Column] = []
    for c in cols:
        parts += [c, c.isNull()]
    # As one struct, since Spark hashes its fields in small methods: wide rows take far less
    # time, and the hash is the same as that of the separate columns.
    row = F.struct(*[part.alias(f"_{i}") for i, part in enumerate(parts)])
    return F.xxhash64(F.lit(seed), F.lit(salt), row)


def with_row_hashes(df: DataFrame, seed: int, salts: list[str]) -> DataFrame:
    """Add the hashes that put rows in order for draws with these salts.

    Later draws use them instead of reading whole rows again, and stay the same when
    columns that nothing else needs have been dropped.
    """
    return df.withColumns({_stored(s, salt): row_hash(_cols(df), s, salt) for salt in salts for s in (seed, seed + 1)})


def row_hash_columns(df: DataFrame) -> list[str]:
    """The columns that `with_row_hashes` added."""
    return [c for c in df.columns if c.startswith(STORED)]


def _stored(seed: int, salt: str) -> str:
    return f"{STORED}{salt}_{seed}"


def with_hash_order(df: DataFrame, seed: int, salt: str) -> DataFrame:
    def hashed(s: int) -> Column:
        stored = _stored(s, salt)
        return F.col(stored) if stored in df.columns else row_hash(_cols(df), s, salt)

    return df.withColumns({
        H1: hashed(seed),
        H2: hashed(seed + 1),
        BUCKET: F.shiftright(hashed(seed), 64 - BUCKET_BITS),
    })


def _cutoff_bucket(hashed: DataFrame, n: int) -> tuple[int | None, int]:
    """(bucket holding the n-th row in hash order, rows still needed from it).

    Works on the per-bucket counts only (at most 2^18 rows). Returns (None, 0)
    when there are n rows or fewer, so every row is taken.
    """
    counts = hashed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    row = (
        counts.withColumn("before", before)
        .where((F.col("before") < F.lit(n)) & (F.col("before") + F.col("n") >= F.lit(n)))
        .select(BUCKET, (F.lit(n) - F.col("before")).alias("need"))
        .first()
    )
    if row is None:
        return None, 0
    return int(row[BUCKET]), int(row["need"])


def repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Each row `count` times (0 drops it). Large counts are split into chunks that
    are spread over tasks before the copies are generated."""
    spark: SparkSession = df.sparkSession
    k = count.cast("bigint")
    base = df.withColumn("_k", k).where(F.col("_k") > 0)
    chunks = base.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_k") - 1) / REPEAT_CHUNK).cast("bigint"))))
    chunks = chunks.withColumn("_n", F.least(F.lit(REPEAT_CHUNK).cast("bigint"), F.col("_k") - F.col("_c") * REPEAT_CHUNK))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(partitions, "_c", H1) if H1 in df.columns else chunks.repartition(partitions)
    out = chunks.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
    return out.drop("_k", "_c", "_n", "_i")


def _boundary_takes(hashed: DataFrame, bucket: int, need: int, data_cols: list[str]) -> DataFrame:
    """Distinct rows of the cut-off bucket with their multiplicity and how many of
    their copies fall before the cut-off."""
    grouped = (
        hashed.where(F.col(BUCKET) == F.lit(bucket))
        .groupBy(*[F.col(f"`{c}`") for c in data_cols], F.col(H1), F.col(H2))
        .agg(F.count(F.lit(1)).alias(MULT))
    )
    order = Window.partitionBy(F.lit(bucket)).orderBy(H1, H2).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(MULT).over(order), F.lit(0))
    take = F.greatest(F.lit(0), F.least(F.col(MULT), F.lit(need) - before))
    return grouped.withColumn("_take", take)


def first_n(df: DataFrame, n: int, seed: int, salt: str) -> DataFrame:
    """Exactly min(n, rows) rows: the first in seeded hash order, repeats counted
    as separate rows. The same input, n and seed give the same rows under any
    partitioning."""
    if n <= 0:
        return df.limit(0)
    data_cols = df.columns
    hashed = with_hash_order(df, seed, salt)
    bucket, need = _cutoff_bucket(hashed, n)
    if bucket is None:
        return df
    whole = hashed.where(F.col(BUCKET) < F.lit(bucket)).select(*[F.col(f"`{c}`") for c in data_cols])
    takes = _boundary_takes(hashed, bucket, need, data_cols)
    part = repeat_rows(takes.select(*[F.col(f"`{c}`") for c in data_cols], H1, "_take"), F.col("_take"))
    return whole.unionByName(part.select(*[F.col(f"`{c}`") for c in data_cols]))


def mark_first_n(df: DataFrame, n: int, seed: int, salt: str, flag: str) -> DataFrame:
    """Every row once, with boolean `flag` true on exactly min(n, rows) rows: the
    first in seeded hash order."""
    data_cols = df.columns
    sel = [F.col(f"`{c}`") for c in data_cols]
    if n <= 0:
        return df.withColumn(flag, F.lit(False))
    hashed = with_hash_order(df, seed, salt)
    bucket, need = _cutoff_bucket(hashed, n)
    if bucket is None:
        return df.withColumn(flag, F.lit(True))
    rest = hashed.where(F.col(BUCKET) != F.lit(bucket)).select(*sel, (F.col(BUCKET) < F.lit(bucket)).alias(flag))
    takes = _boundary_takes(hashed, bucket, need, data_cols)
    picked = repeat_rows(takes.select(*sel, H1, "_take"), F.col("_take")).select(*sel).withColumn(flag, F.lit(True))
    left = repeat_rows(takes.select(*sel, H1, (F.col(MULT) - F.col("_take")).alias("_left")), F.col("_left")).select(*sel).withColumn(flag, F.lit(False))
    return rest.unionByName(picked).unionByName(left)


def distinct_rank(values: DataFrame, column: str) -> DataFrame:
    """0-based rank of each distinct non-NULL value of `column` in ascending order.

    Distinct values are range-partitioned, numbered inside each partition, and
    shifted by the counts of the partitions before (a table with one row per
    partition): exact, and never a single-task sort of all values.
    """
    v = F.col(f"`{column}`")
    distinct = values.select(v.alias("value")).where(F.col("value").isNotNull()).distinct()
    ranged = range_labelled(distinct, "value")
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy("value")) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_pid").select("value", (F.col("_off") + F.col("_rn")).cast("int").alias("rank"))


def running_sums(df: DataFrame, group: str, order: str, values: dict[str, Column]) -> DataFrame:
    """Add, per name in `values`, the inclusive running sum of that expression within
    `group` in `order` order.

    Rows are range-partitioned on (group, order), so one very large group spreads
    over many partitions. Each partition sums its own run; a table with one row
    per (partition, group) pair gives every run the totals of the runs before it.
    """
    base = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    ranged = range_labelled(base, group, order)
    within = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(within) for k in values})
    totals = ranged.groupBy("_pid", group).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", group, *[
        F.coalesce(F.sum(f"_t_{k}").over(earlier), F.lit(0)).alias(f"_o_{k}") for k in values
    ])
    out = local.join(offsets, ["_pid", group])
    out = out.withColumns({k: F.col(f"_o_{k}") + F.col(f"_l_{k}") for k in values})
    return out.drop("_pid", *[f"_{p}_{k}" for k in values for p in ("v", "l", "o")])


def neighbour_in_order(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                       following: bool = False) -> DataFrame:
    """Add `out`: `value` of the previous row with the same keys in `order` order
    (the next row when `following`), NULL for the first (last). Keys compare
    NULL-safely.

    Equivalent to `lag`/`lead` over a window partitioned by `keys`, but a key
    holding a large share of the rows is not one task: rows are range-partitioned
    on (keys, order), each partition takes its neighbours locally, and the first
    row of a key in a partition takes the last value of that key in the nearest
    earlier partition, from a table with one row per (partition, key) run.
    """
    order_cols = [F.col(c).desc_nulls_last() if following else F.col(c).asc_nulls_first() for c in order]
    ranged = range_labelled(df, *[F.col(k) for k in keys], *order_cols)
    run = Window.partitionBy("_pid", *keys).orderBy(*order_cols)
    local = ranged.withColumns({out: F.lag(value).over(run), "_first": F.row_number().over(run) == 1})
    position = F.struct(*[F.col(c) for c in order])
    last = F.min_by(value, position) if following else F.max_by(value, position)
    runs = ranged.groupBy("_pid", *keys).agg(last.alias("_last"))
    carry = runs.select(
        F.col("_pid").alias("_c_pid"), *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_pid")).alias("_carry"),
    )
    match = F.col("_pid") == F.col("_c_pid")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = local.join(carry, match, "left")
    filled = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))
    return joined.withColumn(out, filled).drop("_pid", "_first", "_carry", "_c_pid", *[f"_c_{k}" for k in keys])


def carry_forward(df: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: the latest non-NULL `value` among the rows with the same keys up to this
    one in `order` order. Keys compare NULL-safely.

    Spread over range partitions as `neighbour_in_order` is: the rows of a key that come
    before its first value in a partition take the last one of the partitions before.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = range_labelled(df, *[F.col(k) for k in keys], *order_cols)
    upto = Window.partitionBy("_pid", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn(out, F.last(value, ignorenulls=True).over(upto))
    position = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
    runs = ranged.groupBy("_pid", *keys).agg(F.max_by(value, position).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = runs.select(
        F.col("_pid").alias("_c_pid"), *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.last("_last", ignorenulls=True).over(earlier).alias("_carry"),
    )
    match = F.col("_pid") == F.col("_c_pid")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = local.join(carry, match, "left").withColumn(out, F.coalesce(out, "_carry"))
    return joined.drop("_pid", "_carry", "_c_pid", *[f"_c_{k}" for k in keys])
