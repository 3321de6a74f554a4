"""Jobs that apply one corpus operator to a whole table of a folder.

Each takes (spark, folder of <table>.parquet files) and returns one row per row of its
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    bpe, class_model, exact_dedup, html_text, line_dedup, mixing, near_dedup, quality, secret_scan, sharding, suffix_dedup,
)
from cardwatch.sources.tables import read_table


def encode_texts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of ids and decoded text."""
    return bpe.encoding_digests(read_table(spark, base, "documents"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.deduplicate_batch(read_table(spark, base, "documents"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_by_source(read_table(spark, base, "documents"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats."""
    found = line_dedup.drop_repeated_lines(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdicts."""
    return quality.judge_documents(read_table(spark, base, "documents"))


def shard_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, base, "documents"))


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of web pages."""
    return html_text.extract_pages(read_table(spark, base, "pages"))


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in texts."""
    return secret_scan.secret_report(read_table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of texts without passages that earlier documents have."""
    return suffix_dedup.repeated_passage_report(read_table(spark, base, "documents"))


def score_language(spark: SparkSession, base: str) -> DataFrame:
    """How probable texts are under a model of nine tenths of them."""
    docs = read_table(spark, base, "documents")
    return class_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
