"""Quality rules for documents, with a verdict on each host.

A text that breaks a hard rule is rejected. One that looks like junk (too many symbols,
mostly capitals) is judged with its host: the host's share of such texts is shrunk towards
the share of all hosts by a beta prior fitted to them. Where that rate is far below the
prior's mean, the host is reliable and such texts stay. Where it is far above, texts go that
are only half as bad. Texts that come nowhere near a limit are always kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cardwatch.llm.common import map_texts, words
from cardwatch.session import discard, materialize

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# Soft rules.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_CAPITALS_SHARE = 0.3
# The share of a soft limit from which a text is suspect.
SUSPECT_SHARE = 0.5
# A host is reliable below this share of the prior's mean, and unreliable above that one.
RELIABLE, UNRELIABLE = 0.5, 2.0
# Texts that a task hands over at once.
ROWS = 256
# How bad a text is.
CLEAN, SUSPECT, SOFT_FAILED, BASE_FAILED = range(4)

MEASURES = (
    "doc_id bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, severity int"
)


def repeated_words(found: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice, the first occurrence included."""
    windows = list(zip(found, found[1:], found[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(found))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered[at : at + 3] = b"\1\1\1"
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure(doc_id: int | None, host: str | None, text: str | None) -> tuple:
    text = text or ""
    found = words(text)
    word_chars = len(text) - sum(map(text.count, SPACES))
    n_symbols, n_repeated = sum(map(text.count, SYMBOLS)), repeated_words(found)
    n_capitals = 0 if text.islower() else sum(map(str.isupper, text))

    def junk(share: float) -> bool:
        return (
            n_symbols > share * MAX_SYMBOLS_PER_WORD * len(found) or n_capitals > share * MAX_CAPITALS_SHARE * word_chars
        )

    if len(found) < MIN_WORDS or n_repeated > MAX_REPEATED_SHARE * len(found):
        severity = BASE_FAILED
    else:
        severity = SOFT_FAILED if junk(1) else SUSPECT if junk(SUSPECT_SHARE) else CLEAN
    return doc_id, host, len(found), word_chars, n_symbols, repeated_lines(text), n_repeated, severity


def host_rates(measured: DataFrame) -> DataFrame:
    """host, n_documents, n_failed, failure_rate and tolerated, the worst severity that stays.

    Of the texts that pass the hard rules, failures are those that look like junk. Rates
    are shrunk by a beta prior whose mean and strength come from the mean and variance of
    the hosts' own rates. With one host, or hosts that all agree, they stay close to the mean.
    """
    hosts = materialize(
        measured.where(F.col("severity") < BASE_FAILED).groupBy("host").agg(
            F.count("*").alias("n_documents"), F.count_if(F.col("severity") == SOFT_FAILED).alias("n_failed"),
        ),
        "host_counts",
    )
    rate = F.col("n_failed") / F.col("n_documents")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_documents")).alias("mean"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("n_documents")).alias("noise"),
    ).first()
    mean = prior["mean"] or 0.0
    spread = mean * (1 - mean)
    # What the rates vary beyond the noise of drawing n documents.
    variance = max((prior["variance"] or 0.0) - spread * (prior["noise"] or 0.0), spread / 1000, 1e-9)
    strength = max(spread / variance - 1, 1.0)
    rate = F.col("failure_rate")
    return hosts.withColumn(
        "failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    ).withColumn(
        "tolerated",
        F.when(rate < RELIABLE * mean, SOFT_FAILED).when(rate > UNRELIABLE * mean, CLEAN).otherwise(SUSPECT),
    )


def _measured(docs: DataFrame, host_column: str) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col(host_column).cast("string"), F.col("text").cast("string")
    )
    return materialize(map_texts(texts, MEASURES, lambda: measure), "quality_measures")


def judge_documents(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """One row per input row: doc_id, the measures, base_failed, soft_failed,
    host_failure_rate and kept.

    A null text has no words and fails. Documents without a host share one verdict.
    Repeated rows each get a row; other columns are ignored.
    """
    measured = _measured(docs, host_column)
    rates = host_rates(measured).select(F.col("host").alias("rated_host"), "failure_rate", "tolerated")
    severity = F.col("severity")
    return measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (severity == BASE_FAILED).alias("base_failed"),
        F.coalesce(severity <= F.col("tolerated"), F.lit(False)).alias("kept"),
        (severity == SOFT_FAILED).alias("soft_failed"), F.col("failure_rate").alias("host_failure_rate"),
    )


def keep_good_documents(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with all their columns.

    Texts are measured a second time where they are, instead of being shuffled to meet their
    verdicts: only the table of hosts is joined.
    """
    at = docs.columns.index("text")

    def with_severity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                block = batch.slice(first, ROWS)
                found = [measure(None, None, text.as_py())[-1] for text in block.column(at)]
                yield block.append_column("_severity", pa.array(found, pa.int32()))

    measured = _measured(docs, host_column)
    hosts = materialize(host_rates(measured).select(F.struct("host", "tolerated").alias("_host")), "host_verdicts")
    discard(measured)
    judged = docs.mapInArrow(with_severity, StructType([*docs.schema.fields, StructField("_severity", IntegerType())]))
    same = F.col(f"`{host_column}`").cast("string").eqNullSafe(F.col("_host.host"))
    return judged.join(hosts, same).where("_severity <= _host.tolerated").select(*[F.col(f"`{c}`") for c in docs.columns])
