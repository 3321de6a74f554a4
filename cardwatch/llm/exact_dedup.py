"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by digest. A
batch of documents is reduced to one row per digest, anti-joined with the index bucket
by bucket, and what is new is appended. Only digests are shuffled, never texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.common import ascii_lower
from cardwatch.session import materialize, run_folder

# A digest with more than this share of a batch is joined by broadcast; there are at
# most 1,000 such digests, whatever the size of the batch.
HOT_SHARE = 1000


def create_index(spark: SparkSession, table: str, location: str, buckets: int | None = None) -> str:
    """Create an empty index table, bucketed and sorted by digest; returns its name."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet"
        f" CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text, lower-cased in A-Z only; null counts as empty."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest")
    )


def add_digests(digests: DataFrame, table: str) -> None:
    """Append the batch's texts that the index does not hold yet.

    Of equal new texts the one with the largest doc_id becomes the text's keeper.
    """
    spark = digests.sparkSession
    batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    known = spark.table(table).select("digest")
    batch.join(known.hint("merge"), "digest", "left_anti").write.insertInto(table)


def deduplicate(docs: DataFrame, table: str) -> DataFrame:
    """Add a batch to the index and report every row of it, dropped ones too.

    Returns doc_id, keep_id, group_size, kept and text_sha256. A text that an earlier
    batch brought keeps that batch's keeper and group size, so all its rows here are
    dropped unless they repeat the keeper's doc_id. A null text equals an empty one; a
    null doc_id is never a keeper while its text has others. Other columns are ignored.
    """
    digests = materialize(text_digests(docs), "text_digests")
    add_digests(digests, table)
    index = docs.sparkSession.table(table)
    frequent = digests.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") * HOT_SHARE > digests.count())
    hot = index.join(F.broadcast(frequent.select("digest")), "digest", "left_semi")
    # Frequent texts find their keeper by broadcast, all others in their bucket.
    marked = digests.join(
        F.broadcast(hot.select("digest", F.struct("keep_id", "group_size").alias("hot"))), "digest", "left"
    )
    by_broadcast = marked.where(F.col("hot").isNotNull()).select("digest", "doc_id", "hot.*")
    others = marked.where(F.col("hot").isNull()).select("digest", "doc_id").join(index.hint("merge"), "digest")
    return by_broadcast.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_batch(docs: DataFrame) -> DataFrame:
    """`deduplicate` with a new index under the shared checkpoint folder."""
    spark = docs.sparkSession
    name = f"text_index_{uuid.uuid4().hex}"
    return deduplicate(docs, create_index(spark, name, run_folder(spark, name)))
