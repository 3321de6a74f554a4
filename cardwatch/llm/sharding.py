"""Shards of nearly equal bytes through a fixed set of virtual slots.

Rows are hashed into thousands of slots once and for all. Slots, not rows, are placed on
shards, by the bytes they hold. The placement is a small versioned table; growing or
rebalancing writes a new version that moves as few slots as it can.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.session import materialize, run_folder

SLOTS = 4096
SHARDS = 8


def place_slots(sizes: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """The shard of each slot, with near-equal bytes per shard.

    Slots go to the emptiest shard, largest first. With a `current` placement, slots
    stay where they are unless their shard is gone or holds more than its share; such a
    shard gives up its largest slots that fit the excess.
    """
    placed, loads = [-1] * len(sizes), [0] * shards
    share = sum(sizes) / shards
    for slot, shard in enumerate(current or []):
        if shard < shards:
            placed[slot] = shard
            loads[shard] += sizes[slot]
    by_size = sorted(range(len(sizes)), key=lambda slot: (-sizes[slot], slot))
    if current:
        for slot in by_size:
            shard = placed[slot]
            if shard >= 0 and sizes[slot] and loads[shard] - sizes[slot] >= share:
                placed[slot] = -1
                loads[shard] -= sizes[slot]
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for slot in by_size:
        if placed[slot] < 0:
            load, shard = emptiest[0]
            placed[slot] = shard
            heapq.heapreplace(emptiest, (load + sizes[slot], shard))
    return placed


def save_slot_map(spark: SparkSession, placed: list[int], folder: str, version: int) -> DataFrame:
    """Write one version of the slot-to-shard map and read it back."""
    path = f"{folder}/version={version}"
    spark.range(len(placed)).select(
        F.col("id").cast("int").alias("virtual_slot"),
        F.element_at(F.lit(placed), F.col("id").cast("int") + 1).alias("shard"),
    ).coalesce(1).write.parquet(path)
    return spark.read.schema("virtual_slot int, shard int").parquet(path)


def load_slot_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    saved = spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")
    return [row["shard"] for row in saved.orderBy("virtual_slot").collect()]


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, map_folder: str | None = None, version: int = 1
) -> DataFrame:
    """Give every row a shard and a gapless position within it.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; null counts as empty),
    text_crc32, law ("bytes": shards hold nearly equal bytes), shard, slot (position in
    the shard from 0), grown_shard (null: a new shard is filled by bytes, not by key) and
    virtual_slot. From version 2 on, the map starts from the version before. Rows that
    repeat a doc_id share a virtual slot; null ids share one; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
        ),
        "shard_sizes",
    )
    # One row per virtual slot, so at most SLOTS rows reach the driver.
    totals = {r[0]: r for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    folder = map_folder or run_folder(spark, "slot_maps")
    before = load_slot_map(spark, folder, version - 1) if version > 1 else None
    placed = place_slots([totals[s][1] if s in totals else 0 for s in range(SLOTS)], shards, before)
    first_rows, filled = [], [0] * shards
    for slot, shard in enumerate(placed):
        first_rows.append(filled[shard])
        filled[shard] += totals[slot][2] if slot in totals else 0
    slot_map = save_slot_map(spark, placed, folder, version).withColumn(
        "first_row", F.element_at(F.lit(first_rows).cast("array<bigint>"), F.col("virtual_slot") + 1)
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (
        rows.withColumn("row_in_slot", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(slot_map), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("first_row") + F.col("row_in_slot")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        )
    )
