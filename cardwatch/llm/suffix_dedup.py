"""Passages of at least 50 bytes that an earlier document has too, found by sorting suffixes.

Two suffixes that agree on 50 bytes agree on everything a fixed rule picks from those
bytes. The rule here is a cover: of the 27 triples of 8-byte words that start in a
50-byte string, the one with the lowest hash is sampled. So it is enough to

1. sample, hash and group the triples of all texts, and drop those that only one
   document has: no repeated passage holds them;
2. cut what is left into phrases where the sampled triples say so; equal phrases are
   settled together, whatever their number, and only the first document's go on;
3. attach every suffix in them to the sampled triple of its first 50 bytes, name it by a
   hash of those bytes, and group equal names under one triple, to find the smallest
   document that has them.

Only whole strings of 50 bytes matter, so suffixes are never ordered beyond them.

Triples and suffixes far outnumber documents. They are dealt by hash into buckets, as arrays
of many at once, and each bucket is sorted by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_texts
from cardwatch.llm.rolling import U64, SubstringHashes, mix
from cardwatch.session import discard, materialize

MIN_BYTES = 50
TRIPLE = 3 * 8
COVER = MIN_BYTES - TRIPLE + 1
CUT_MASK = 3
# About as many hashes are sorted at once.
HASHES_PER_BUCKET = 500_000


def sliding(values: np.ndarray, size: int, pick: Callable) -> np.ndarray:
    """`pick` (minimum or maximum) over every window of `size` values, by doubling."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


class Suffixes:
    """The sampled triples of one text."""

    def __init__(self):
        self.hashes = SubstringHashes()

    def read(self, text: bytes) -> bool:
        """Take a text; False if it is too short to repeat anything."""
        if len(text) < MIN_BYTES:
            return False
        self.triples = self.hashes.read(np.frombuffer(text, np.uint8)).windows(TRIPLE)
        # The sampled triple of the 50 bytes from every place on.
        self.lowest = sliding(self.triples, COVER, np.minimum)
        return True

    def sampled(self) -> np.ndarray:
        return np.unique(self.lowest[np.append(True, self.lowest[1:] != self.lowest[:-1])])

    def repeated(self, triples: np.ndarray) -> np.ndarray:
        """Places from which 50 bytes start whose sampled triple is in `triples` (sorted)."""
        found = np.minimum(np.searchsorted(triples, self.lowest), len(triples) - 1)
        return np.flatnonzero(triples[found] == self.lowest)

    def segments(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of places and triple of each run of places with one sampled triple."""
        own = self.lowest[places]
        # Where each suffix has its triple: the first such place from its start on.
        names, codes = np.unique(own, return_inverse=True)
        found = np.flatnonzero(np.isin(self.triples, names))
        width = len(self.triples) + 1
        keys = np.sort(np.searchsorted(names, self.triples[found]) * width + found)
        first = keys[np.searchsorted(keys, codes * width + places)] % width
        return self._runs(places, own, np.diff(first) != 0)

    def phrases(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As `segments`, cut only where a new triple has a hash that ends in zero bits."""
        own = self.lowest[places]
        return self._runs(places, own, (np.diff(own) != 0) & (own[1:] & U64(CUT_MASK) == 0))

    @staticmethod
    def _runs(places: np.ndarray, own: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.append(True, cuts | (np.diff(places) != 1)))
        return places[starts], np.diff(np.append(starts, len(places))), own[starts]

    def name(self, at: np.ndarray, n: np.ndarray) -> list[int]:
        """Hashes of the bytes that the runs' suffixes start with."""
        return mix(self.hashes.of(at, at + n + MIN_BYTES - 1) + n.astype(U64)).view(np.int64).tolist()


def dealt(hashes: np.ndarray, buckets: int, **values: np.ndarray) -> pa.RecordBatch:
    """A row per bucket that has any of the hashes: its number, the hashes, and their values side by side."""
    bucket = (hashes % U64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    filled = np.flatnonzero(sizes)
    ends = np.append(0, np.cumsum(sizes[filled])).astype(np.int32)
    arrays = {"hashes": hashes.view(np.int64), **values}
    return pa.RecordBatch.from_pydict(
        {"bucket": filled.astype(np.int32)} | {k: pa.ListArray.from_arrays(ends, v[order]) for k, v in arrays.items()}
    )


def sorted_bucket(bucket: pa.Table, *values: str) -> tuple[np.ndarray, ...]:
    """The hashes of a bucket in order, and their values."""
    hashes, *others = (
        np.concatenate([chunk.flatten().to_numpy() for chunk in bucket.column(name).chunks]) for name in ("hashes", *values)
    )
    order = np.argsort(hashes)
    return hashes[order], *(other[order] for other in others)


def sampled_triples(texts: DataFrame, buckets: int) -> DataFrame:
    """The different sampled triples of each text, as `dealt` with doc_ids."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = Suffixes()
        none = np.empty(0, U64)
        for batch in batches:
            found = [
                suffixes.sampled() if suffixes.read((text.as_py() or "").encode()) else none for text in batch.column("text")
            ]
            sizes = np.array([len(triples) for triples in found], np.int64)
            doc_ids = np.repeat(batch.column("doc_id").to_numpy(), sizes)
            yield dealt(np.concatenate([none, *found]), buckets, doc_ids=doc_ids)

    return texts.mapInArrow(sample, "bucket int, hashes array<bigint>, doc_ids array<bigint>")


def repeated_triples(texts: DataFrame) -> DataFrame:
    """doc_id and each different sampled triple of its text that another text has too."""
    def repeated(bucket: pa.Table) -> pa.Table:
        triples, doc_ids = sorted_bucket(bucket, "doc_ids")
        same = triples[1:] == triples[:-1]
        several = np.append(same, False) | np.append(False, same)
        return pa.table({"doc_id": doc_ids[several], "triple": triples[several]})

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A text has about one sampled triple in COVER / 2 bytes.
    buckets = 1 + 2 * size // COVER // HASHES_PER_BUCKET
    return sampled_triples(texts, buckets).groupBy("bucket").applyInArrow(repeated, "doc_id bigint, triple bigint")


def repeated_phrases(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """doc_id, at, n (suffixes), triple and phrase (hash) of what may be repeated."""
    def start() -> Callable:
        suffixes = Suffixes()

        def each(doc_id, text, triples):
            suffixes.read(text.encode())
            places = suffixes.repeated(np.sort(np.array(triples, np.int64).view(U64)))
            at, n, triple = suffixes.phrases(places)
            return doc_id, at.tolist(), n.tolist(), triple.view(np.int64).tolist(), suffixes.name(at, n)

        return each

    schema = "doc_id bigint, at array<int>, n array<int>, triple array<bigint>, phrase array<bigint>"
    return map_texts(texts.join(repeated, "doc_id"), schema, start).select(
        "doc_id", F.inline(F.arrays_zip("at", "n", "triple", "phrase"))
    )


def phrase_segments(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases' segments: doc_id, at, n (suffixes), triple, segment (hash), content."""
    def start() -> Callable:
        suffixes = Suffixes()

        def each(doc_id, text, at, n):
            text = text.encode()
            suffixes.read(text)
            at, n = np.array(at), np.array(n)
            at, n, triple = suffixes.segments(np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum()))
            content = [text[a:e] for a, e in zip(at.tolist(), (at + n + MIN_BYTES - 1).tolist(), strict=True)]
            return doc_id, at.tolist(), n.tolist(), triple.view(np.int64).tolist(), suffixes.name(at, n), content

        return each

    schema = (
        "doc_id bigint, at array<int>, n array<int>, triple array<bigint>, segment array<bigint>,"
        " content array<binary>"
    )
    by_document = phrases.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("phrases")).select(
        "doc_id", "phrases.at", "phrases.n"
    )
    return map_texts(texts.join(by_document, "doc_id"), schema, start).select(
        "doc_id", F.inline(F.arrays_zip("at", "n", "triple", "segment", "content"))
    )


def earlier_suffixes(segments: DataFrame) -> DataFrame:
    """segment and the offsets of suffixes that another segment has in a document
    before the segment's own first one."""
    shared = materialize(
        segments.groupBy("triple").agg(F.min("segment").alias("low"), F.max("segment").alias("high"))
        .where("low < high").select("triple"),
        "shared_triples",
    )
    # Only triples with several different segments leave anything to compare.
    different = materialize(
        segments.join(shared, "triple", "left_semi").groupBy("triple", "segment").agg(
            F.min("doc_id").alias("first_doc"), F.first("content").alias("content")
        ),
        "different_segments",
    )
    discard(shared)
    size = different.agg(F.sum(F.octet_length("content") - (MIN_BYTES - 1))).first()[0] or 0
    buckets = 1 + size // HASHES_PER_BUCKET

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SubstringHashes()
        for batch in batches:
            contents = batch.column("content").to_pylist()
            sizes = np.array([len(content) for content in contents], np.int64)
            n = sizes - (MIN_BYTES - 1)
            offsets = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            starts = np.repeat(np.cumsum(sizes) - sizes, n) + offsets
            hashes.read(np.frombuffer(b"".join(contents), np.uint8))
            yield dealt(
                hashes.of(starts, starts + MIN_BYTES), buckets, offsets=offsets.astype(np.int32),
                **{f"{c}s": np.repeat(batch.column(c).to_numpy(), n) for c in ("segment", "first_doc")},
            )

    def earlier(bucket: pa.Table) -> pa.Table:
        prefixes, segments, docs, offsets = sorted_bucket(bucket, "segments", "first_docs", "offsets")
        starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
        earliest = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs))))
        found = earliest < docs
        return pa.table({"segment": segments[found], "offset": offsets[found]})

    found = materialize(
        different.select("segment", "first_doc", "content").mapInArrow(
            suffixes, "bucket int, hashes array<bigint>, offsets array<int>, segments array<bigint>, first_docs array<bigint>"
        ).groupBy("bucket").applyInArrow(earlier, "segment bigint, offset int")
        .groupBy("segment").agg(F.collect_set("offset").alias("offsets")),
        "earlier_suffixes",
    )
    discard(different)
    return found


def repeated_suffixes(docs: DataFrame) -> DataFrame:
    """doc_id and the arrays at and n: from each of the n places from `at` on, 50 bytes start
    that also start in a document with a smaller doc_id."""
    texts = _texts(docs).where("doc_id is not null")
    repeated = materialize(
        repeated_triples(texts).groupBy("doc_id").agg(F.collect_list("triple").alias("triples")),
        "repeated_triples_by_document",
    )
    phrases = materialize(repeated_phrases(texts, repeated), "phrases")
    discard(repeated)
    firsts = materialize(
        phrases.groupBy("triple", "phrase").agg(F.min("doc_id").alias("first_doc")), "first_phrases"
    )
    known = phrases.join(firsts, ["triple", "phrase"])
    segments = materialize(phrase_segments(texts, known.where("doc_id = first_doc")), "segments")
    earlier = earlier_suffixes(segments)
    found = materialize(
        segments.groupBy("triple", "segment").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
        ).join(earlier, "segment", "left")
        .where("offsets is not null or first_doc < last_doc").drop("last_doc"),
        "repeated_segments",
    )
    later = F.col("doc_id") > F.col("first_doc")
    whole = F.array(F.struct("at", "n"))
    single = F.transform("offsets", lambda offset: F.struct((F.col("at") + offset).cast("int").alias("at"), F.lit(1).alias("n")))
    in_first = segments.drop("content").join(found, ["triple", "segment"]).where(
        later | F.col("offsets").isNotNull()
    ).select("doc_id", F.when(later, whole).otherwise(single).alias("runs"))
    runs = materialize(
        in_first.unionByName(known.where(later).select("doc_id", whole.alias("runs"))).groupBy("doc_id").agg(
            F.flatten(F.collect_list("runs")).alias("runs")
        ).select("doc_id", "runs.at", "runs.n"),
        "repeated_suffixes",
    )
    discard(phrases, firsts, segments, earlier, found)
    return runs


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def removed_spans(size: int, at: list[int], n: list[int]) -> np.ndarray:
    """Start and end of the maximal removed runs of bytes, as rows."""
    at, n = np.array(at, np.int64), np.array(n, np.int64)
    change = np.bincount(at, minlength=size + 1) - np.bincount(at + n + MIN_BYTES - 1, minlength=size + 1)
    removed = np.cumsum(change[:-1]) > 0
    return np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2)


def _mapped(docs: DataFrame, schema: str, finish: Callable) -> DataFrame:
    runs = repeated_suffixes(docs)

    def each(doc_id, text, at, n):
        text = (text or "").encode()
        spans = removed_spans(len(text), at or [], n or [])
        at, kept = 0, []
        for start, end in spans.tolist():
            kept.append(text[at:start])
            at = end
        kept.append(text[at:])
        return doc_id, *finish(text, spans, b"".join(kept))

    return map_texts(_texts(docs).join(runs, "doc_id", "left"), schema, lambda: each)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, spans (start, end in bytes) and kept (the remaining bytes) per row.

    A byte goes if a 50-byte string that covers it also starts in a document with a
    smaller doc_id. Null texts count as empty; rows that repeat a doc_id count as one
    document, and rows with a null doc_id are left alone. Other columns are ignored.
    """
    return _mapped(
        docs, "doc_id bigint, spans array<struct<start:int,end:int>>, kept binary",
        lambda text, spans, kept: ([{"start": s, "end": e} for s, e in spans.tolist()], kept),
    )


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """`remove_repeated_passages` as counts and a digest of the remaining bytes."""
    return _mapped(
        docs, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        lambda text, spans, kept: (len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()),
    )
