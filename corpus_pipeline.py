"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder of the tables) and works on everything that the
stage before it kept. `run` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe, line_dedup, mixing, near_dedup, quality
from cardwatch.llm.common import join_texts
from cardwatch.session import discard, materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the ids in `dropped`; rows with a null doc_id stay."""
    ids = dropped.select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules reject; every row gets a verdict of its own."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take repeated lines out of the texts; drop documents of which nothing is left."""
    # Other columns travel together, so none can clash with the operator's own.
    others = F.struct(F.lit(True).alias("_row"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others.alias("row")))
    left = F.coalesce(F.regexp_like("text", F.lit(mixing.WORD)), F.lit(False))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return found.where((F.col("n_removed") == 0) | left).select(
        *[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, materialize(near_dedup.near_duplicates(docs).where("not kept").select("doc_id"), "dropped"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    The last copy of one document per source may exceed the target: texts stay whole.
    """
    copies = materialize(
        mixing.mix_by_source(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
        .where("mixed_copies > 0"),
        "copies",
    )
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (
        join_texts(row, copies, F.col("row.doc_id").eqNullSafe(F.col("mixed_id")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("mixed_copies").cast("int"))))
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every text, with the decoded text."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, stored = spark.read.parquet(f"{base}/documents.parquet"), []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "_"))
        discard(*stored)
        stored = [docs]
    return docs
