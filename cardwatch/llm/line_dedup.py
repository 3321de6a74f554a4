"""Lines that repeat across a corpus, exactly or with one word changed.

Lines are compared by words. Equal lines are found by one hash. For the others every
line emits its deletion neighbourhood: each way to leave out one word, as a hashed key of
the words before and after the gap, and the line itself with an empty gap at every place.
Lines that share a key differ by one word replaced, added or removed there. The earliest
line of a key stays, the others are dropped after their distance has been confirmed.

Two lines with one edit agree on their first or on their second half. So only lines that
share a half with another line emit their neighbourhood; no pair is lost by that.

Two documents may share a line of a few words by chance. Such a line counts as repeated
once several documents of the whole corpus hold it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import join_texts, map_texts
from cardwatch.llm.near_dedup import SPACES
from cardwatch.llm.rolling import U64, SubstringHashes, mix
from cardwatch.session import discard, materialize

# A line of fewer words is dropped only if at least so many documents hold it.
MIN_WORDS = 5
MIN_DOCUMENTS = 3
# One changed word counts as a repetition from this length on.
MIN_WORDS_FOR_EDIT = 8

NEWLINE = 10


class LineHashes:
    """Hashes of the lines of a text and of runs of words in them."""

    def __init__(self):
        self.letters, self.words = SubstringHashes(), SubstringHashes()

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line numbers (from 0), first word and end word of the lines that have words."""
        data = np.frombuffer(text.encode(), np.uint8)
        edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        self.words.read(self.letters.read(data).of(starts, ends))
        breaks = np.flatnonzero(data == NEWLINE)
        first = np.searchsorted(starts, np.concatenate([[0], breaks]))
        last = np.append(first[1:], len(starts))
        lines = np.flatnonzero(last > first)
        return lines, first[lines], last[lines]

    def run(self, start, end) -> np.ndarray:
        return mix(self.words.of(start, end) + (end - start).astype(U64))

    def halves(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Four keys per line: its halves, and those it would have with one word less."""
        sizes = last - first
        keys = []
        for size in (sizes, sizes - 1):
            half = size // 2
            tag = size.astype(U64) * U64(2)
            keys += [mix(self.run(first, first + half) + tag), mix(self.run(last - (size - half), last) + tag + U64(1))]
        return np.stack(keys, axis=1)

    def neighbourhood(self, first: int, last: int) -> np.ndarray:
        """Keys (words before, words after) of every gap of one word and of none."""
        gaps = np.arange(first, last + 1)
        before = self.run(np.full(len(gaps), first), gaps) * U64(0x9E3779B97F4A7C15)
        after = self.run(gaps, np.full(len(gaps), last))
        return mix(np.concatenate([before + after, before[:-1] + after[1:]]))


def hash_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, line (hash of its words), short and halves, for every line with words."""
    def start() -> Callable:
        hashes = LineHashes()

        def each(doc_id, text):
            lines, first, last = hashes.read(text or "")
            whole = hashes.run(first, last).view(np.int64).tolist()
            sizes = last - first
            long = sizes >= MIN_WORDS_FOR_EDIT
            halves = iter(hashes.halves(first[long], last[long]).view(np.int64).tolist())
            return doc_id, [
                {"line_no": n, "line": w, "short": k < MIN_WORDS, "halves": next(halves) if k >= MIN_WORDS_FOR_EDIT else None}
                for n, w, k in zip(lines.tolist(), whole, sizes.tolist(), strict=True)
            ]

        return each

    schema = "doc_id bigint, lines array<struct<line_no:int,line:bigint,short:boolean,halves:array<bigint>>>"
    return map_texts(_texts(docs), schema, start).select("doc_id", F.inline("lines"))


def neighbourhoods(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, line_no, line, words and keys of the lines named in `wanted`."""
    def start() -> Callable:
        hashes = LineHashes()

        def each(doc_id, text, numbers):
            lines, first, last = hashes.read(text or "")
            parts, found = (text or "").split("\n"), []
            for i in np.flatnonzero(np.isin(lines, numbers)):
                found.append({
                    "line_no": int(lines[i]),
                    "line": int(hashes.run(first[i : i + 1], last[i : i + 1]).view(np.int64)[0]),
                    "content": parts[lines[i]],
                    "keys": np.unique(hashes.neighbourhood(first[i], last[i])).view(np.int64).tolist(),
                })
            return doc_id, found

        return each

    numbers = wanted.groupBy("doc_id").agg(F.collect_list("line_no").alias("numbers"))
    schema = "doc_id bigint, lines array<struct<line_no:int,line:bigint,content:string,keys:array<bigint>>>"
    return map_texts(join_texts(_texts(docs), numbers, "doc_id"), schema, start).select("doc_id", F.inline("lines"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def within_one_edit(left: str, right: str) -> bool:
    """Whether the lines differ by at most one word replaced, added or removed."""
    a, b = sorted((left.encode().split(), right.encode().split()), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def edited_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of the lines that repeat an earlier line with one word changed.

    `firsts` has one row per different line: line, halves, and its first place.
    """
    halves = firsts.where("halves is not null").select("line", "doc_id", "line_no", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = materialize(
        halves.join(shared, "half", "left_semi").select("doc_id", "line_no").distinct(), "lines_with_shared_half"
    )
    place = F.struct("doc_id", "line_no", "line")
    lines = materialize(neighbourhoods(docs, wanted).withColumn("place", place), "line_neighbourhoods")
    keys = lines.select("place", F.explode("keys").alias("key"))
    earliest = materialize(
        keys.groupBy("key").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "earliest_lines",
    )
    pairs = keys.join(earliest, "key").where("earliest < place").groupBy("place").agg(F.min("earliest").alias("earliest"))
    contents = lines.select("place", "content")
    both = (
        pairs.join(contents, "place")
        .join(contents.select(F.col("place").alias("earliest"), F.col("content").alias("earlier")), "earliest")
        .select("place.line", "content", "earlier")
    )
    edited = materialize(
        map_texts(
            both, "line bigint, confirmed boolean", lambda: lambda line, a, b: (line, within_one_edit(a, b))
        ).where("confirmed").select("line").distinct(),
        "edited_lines",
    )
    discard(wanted, lines, earliest)
    return edited


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and the numbers (from 0) of its lines that repeat an earlier line.

    Earlier means a smaller doc_id, or the same document further up. Lines of fewer than
    MIN_WORDS words count if at least MIN_DOCUMENTS documents hold them.
    """
    lines = materialize(hash_lines(docs).where("doc_id is not null"), "line_hashes")
    firsts = materialize(
        lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no", "short", "halves")).alias("first")).select("line", "first.*"),
        "first_lines",
    )
    edited = edited_lines(docs, firsts)
    widespread = (
        lines.where("short").select("line", "doc_id").distinct()
        .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("line")
    )
    counted = firsts.where("not short").unionByName(firsts.where("short").join(widespread, "line", "left_semi"))
    origins = materialize(
        counted.select("line", F.struct("doc_id", "line_no").alias("first")).join(
            edited.withColumn("edited", F.lit(True)), "line", "left"
        ),
        "line_origins",
    )
    repeated = F.col("edited").isNotNull() | (F.struct("doc_id", "line_no") != F.col("first"))
    found = materialize(
        lines.select("line", "doc_id", "line_no").join(origins, "line").where(repeated).groupBy("doc_id").agg(
            F.collect_set("line_no").alias("repeated")
        ),
        "repeated_lines",
    )
    discard(lines, firsts, edited, origins)
    return found


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with repeated lines taken out of `text`, and n_lines, n_removed.

    The earliest copy of every line stays, as do blank lines and lines of fewer than
    MIN_WORDS words that fewer than MIN_DOCUMENTS documents hold. A null text stays null
    and has no lines. Rows that repeat a doc_id count as one document, and rows with a
    null doc_id are left alone. Other columns pass through.
    """
    repeated = repeated_lines(docs).select(F.col("doc_id").alias("repeated_in"), "repeated")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = join_texts(row, repeated, F.col("row.doc_id") == F.col("repeated_in"), "left")
    lines = F.split("row.text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
    kept = F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *[
            F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(kept).alias(c) if c == "text"
            else F.col(f"row.`{c}`").alias(c)
            for c in docs.columns
        ],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).alias("n_removed"),
    )
