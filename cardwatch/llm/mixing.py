"""Mixing overlapping sources to target weights by min-cost flow.

Documents are aggregated by the set of sources they belong to. Words flow from these
sets to the sources' quotas; the first copy of a text is free, each further copy costs
more, so texts are repeated only where a quota cannot be met otherwise. A source that
shares no document with another one fills its quota alone, so the flow is solved for
overlapping sources only. The words that each set must give are then taken from its
documents in a seeded random order.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.operators.ordered import range_labelled
from cardwatch.session import discard, materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
SEED = 17
# Combinations of overlapping sources that the flow is solved for on the driver; more
# raise an error. Sources without an overlap do not count, whatever their number.
MAX_SETS = 100_000
# Slices of the seeded order; only the slice with the cut-off is sorted by row.
SLICE_BITS = 16
START = object()


def source_targets(
    sizes: DataFrame, share: float = MIX_SHARE, weights: tuple = WEIGHTS, copies: int = MAX_COPIES
) -> DataFrame:
    """`sizes` (source, words) with the words to take from each source as `target`:
    `share` of all words by weight, at most `copies` times a source's own size, the excess
    going to the others by weight.

    Sources take the weights in turn, by code point, null last.
    """
    by_name = F.col("source").asc_nulls_last()
    ranges = range_labelled(sizes, by_name)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = ranges.groupBy("_pid").agg(F.count("*").alias("n")).select(
        "_pid", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    place = F.col("start") + F.row_number().over(Window.partitionBy("_pid").orderBy(by_name)) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighted = materialize(
        ranges.join(F.broadcast(starts), "_pid").select("source", "words", turn.alias("weight")), "source_weights"
    )
    discard(ranges)
    most = copies * F.col("words")
    # Words per weight rise from step to step as more sources are full.
    unit, n_full = 0.0, -1
    while True:
        full = F.lit(unit) * F.col("weight") >= most if n_full >= 0 else F.lit(False)
        now = weighted.agg(
            F.sum("words").alias("words"), F.count_if(full).alias("n_full"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0)).alias("in_full"), F.sum(F.when(~full, F.col("weight"))).alias("free"),
        ).first()
        if now["n_full"] == n_full or not now["free"]:
            return weighted.select(
                "source", "words", F.when(full, most.cast("double")).otherwise(F.lit(unit) * F.col("weight")).alias("target")
            )
        unit, n_full = (share * now["words"] - now["in_full"]) / now["free"], now["n_full"]


def route_words(sets: dict[tuple, int], quotas: dict, copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words to take from each set of sources so that quotas are met at least cost.

    Every copy of a text costs more than the one before, and a path through the sets
    costs what its first copy costs. So the cheapest flow comes from opening the copies
    one after the other and moving words along free paths until nothing moves.
    """
    left = dict(quotas)
    flow: dict = defaultdict(lambda: defaultdict(int))  # source -> set -> words
    taken = dict.fromkeys(sets, 0)
    for _ in range(copies):
        for start in sets:
            room = sets[start]
            while room > 0 and (path := _free_path(start, flow, left)):
                end = path[0][0]
                moved = min(room, left[end], *(flow[back][via] for _, via, back in path[:-1]))
                for source, via, back in path:
                    flow[source][via] += moved
                    if back is not START:
                        flow[back][via] -= moved
                left[end] -= moved
                room -= moved
                taken[start] += moved
    return taken


def _free_path(start: tuple, flow: dict, left: dict) -> list[tuple]:
    """Steps (source, set that feeds it, source the words are taken back from), last first."""
    came = {source: (start, START) for source in start}
    queue = deque(came)
    while queue:
        source = queue.popleft()
        if left[source] > 0:
            path = []
            while source is not START:
                path.append((source, *came[source]))
                source = came[source][1]
            return path
        for other, words in flow[source].items():
            for s in other if words > 0 else ():
                if s not in came:
                    came[s] = (other, source)
                    queue.append(s)
    return []


def mix_documents(docs: DataFrame, sources: Column, targets=source_targets, seed: int = SEED) -> DataFrame:
    """Choose how much of each document a mix takes.

    `sources` is an array with the sources of a row; `targets` adds the words wanted from
    each source to a table of their sizes. Returns doc_id, sources, size (words), copies (times the
    text is used, the last one maybe in part), taken (words, at most MAX_COPIES times the
    size), source_sizes and targets (both by source as in `sources`). Texts without words
    and rows without a source give nothing. Rows that repeat a doc_id are chosen one by
    one; other columns are ignored.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"))
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.array_sort(F.array_distinct(sources)).alias("sources"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            order.alias("place"),
        ).withColumns({
            "set_key": F.coalesce(F.to_json("sources"), F.lit("")),
            "slice": F.shiftrightunsigned("place", 64 - SLICE_BITS).cast("int"),
        }),
        "mixing_sizes",
    )
    sets = materialize(
        rows.groupBy("set_key").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")), "source_sets"
    )
    members = sets.select("set_key", F.posexplode("sources").alias("at", "source"), "words")
    wanted = materialize(
        targets(members.groupBy("source").agg(F.sum("words").alias("words"))).withColumnRenamed("source", "name"),
        "source_targets",
    )
    plans = sets.drop("sources").join(
        members.drop("words").join(wanted, F.col("source").eqNullSafe(F.col("name"))).groupBy("set_key").agg(
            F.array_sort(F.collect_list(F.struct("at", "words", "target"))).alias("members")
        ), "set_key", "left",
    ).join(_shared_words(sets, members, wanted), "set_key", "left").select(
        "set_key", "words",
        F.coalesce("routed", F.rint(F.get("members.target", F.lit(0))).cast("bigint"), F.lit(0)).alias("taken"),
        F.coalesce("members.words", F.array().cast("array<bigint>")).alias("source_sizes"),
        F.coalesce("members.target", F.array().cast("array<double>")).alias("targets"),
    ).select(
        "set_key", "source_sizes", "targets",
        *[F.when(F.col("words") > 0, F.expr(e)).otherwise(0).alias(n) for n, e in (("full", "taken div words"), ("rest", "taken % words"))],
    )
    # Words before each slice of the seeded order: at most 2^SLICE_BITS rows per set.
    earlier = Window.partitionBy("set_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        rows.groupBy("set_key", "slice").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(plans.select("set_key", "rest"), "set_key")
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("set_key", F.col("slice").alias("cut"), "before")
    )
    # Stored, so that Spark knows the size and broadcasts it only if it is small.
    plans = materialize(plans.join(cuts, "set_key", "left"), "source_plans")
    discard(sets, wanted)
    so_far = Window.partitionBy("set_key", "slice").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    at_cut = rows.join(plans.withColumn("slice", F.col("cut")), ["set_key", "slice"]).withColumn(
        "extra",
        F.greatest(F.lit(0), F.least(
            F.col("size"), F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(so_far), F.lit(0))
        )),
    )
    clear = rows.join(plans, "set_key").where(~F.col("slice").eqNullSafe(F.col("cut"))).withColumn(
        "extra", F.when(F.col("slice") < F.col("cut"), F.col("size")).otherwise(F.lit(0))
    )
    return clear.unionByName(at_cut).select(
        "doc_id", "sources", "size",
        F.when(F.col("size") > 0, F.col("full") + (F.col("extra") > 0).cast("long")).otherwise(0).alias("copies"),
        (F.col("full") * F.col("size") + F.col("extra")).alias("taken"), "source_sizes", "targets",
    )


def _shared_words(sets: DataFrame, members: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_key and routed (words to take) of the sets whose sources overlap with others."""
    shared = members.join(sets.where(F.size("sources") > 1).select("set_key"), "set_key", "left_semi").select(
        F.col("source").alias("shared")
    ).distinct()
    linked = members.join(shared, F.col("source").eqNullSafe(F.col("shared"))).join(
        wanted.select("name", "target"), F.col("source").eqNullSafe(F.col("name"))
    )
    # The limit only detects that there are too many.
    found = linked.groupBy("set_key").agg(
        F.first("words").alias("words"), F.array_sort(F.collect_list(F.struct("at", "source", "target"))).alias("members")
    ).limit(MAX_SETS + 1).collect()
    if len(found) > MAX_SETS:
        raise ValueError(f"overlapping sources have more than {MAX_SETS} combinations")
    names = {r["set_key"]: tuple(m["source"] for m in r["members"]) for r in sorted(found, key=lambda r: r["set_key"])}
    words = {r["set_key"]: r["words"] for r in found}
    quotas = {m["source"]: round(m["target"]) for r in found for m in r["members"]}
    taken = route_words({names[k]: words[k] for k in names}, quotas)
    return sets.sparkSession.createDataFrame([(k, taken[names[k]]) for k in names], "set_key string, routed long")


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Mix by the column `source`: doc_id, size, source_size, target, taken, copies.

    Rows with a null source form a source of their own.
    """
    return mix_documents(docs, F.array(F.col("source").cast("string"))).select(
        "doc_id", "size", F.get("source_sizes", F.lit(0)).alias("source_size"),
        F.get("targets", F.lit(0)).alias("target"), "taken", "copies",
    )
