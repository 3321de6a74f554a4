"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

One hash per shingle, split into bins, gives a document's signature; an empty bin borrows
from the first full one in a fixed random order of its own. Signatures are cut into
bands. Documents that share a band meet in a bucket, where each is compared with one
central document only (a star), not with all others.

Where that leaves a bucket in several components, its documents are compared further, but
only those that share one of their rarest shingles, which no linked pair can miss. Again
they meet few centres first and more each time. So a large group whose members all lie
just under the threshold costs few comparisons. Small sets, for which signatures say
little, meet by their rarest shingles from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.common import ascii_lower, join_texts, map_texts
from cardwatch.llm.components import connected_components
from cardwatch.llm.rolling import U64, SubstringHashes, mix
from cardwatch.session import discard, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent
BANDS, ROWS = 40, 5
BINS = 256  # a power of two, at least BANDS * ROWS
# Sets up to this size meet by their rarest shingles; a linked partner is at most a third larger.
SMALL_SET = 128
# Growth of the number of centres per bucket from one round to the next.
MORE_CENTRES = 16

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20240501)
BORROW_ORDER = np.argsort(np.argsort(_random.random((BINS, BINS)), axis=1), axis=1).astype(np.int16)
PLACES = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=U64) | U64(1)
ROW_FACTORS = _random.integers(1, 1 << 63, ROWS, dtype=U64) | U64(1)


def shingle_hashes(text: bytes, hashes: SubstringHashes) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a lower-cased text."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, U64)
    words = hashes.read(data).of(starts, ends) + (ends - starts).astype(U64)
    n = min(SHINGLE_WORDS, len(words))
    count = len(words) - n + 1
    mixed = np.full(count, n, U64)
    for place in range(n):
        mixed += words[place : place + count] * PLACES[place]
    return np.unique(mix(mixed))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the signature, from sorted shingle hashes."""
    bins = (shingles >> U64(64 - BINS.bit_length() + 1)).astype(np.int64)
    full, first = np.unique(bins, return_index=True)
    signature = shingles[first][BORROW_ORDER[:, full].argmin(axis=1)]
    signature[full] = shingles[first]
    bands = (signature[: BANDS * ROWS].reshape(BANDS, ROWS) * ROW_FACTORS).sum(axis=1, dtype=U64)
    return mix(bands + np.arange(1, BANDS + 1, dtype=U64))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_digest (alike for equal sets), band keys, and all
    shingles of small sets. Sets of middling size have both."""
    def start() -> Callable:
        hashes = SubstringHashes()

        def each(doc_id, text):
            shingles = shingle_hashes(text.encode(), hashes)
            n = len(shingles)
            return (
                doc_id, n,
                hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if n else None,
                band_keys(shingles).view(np.int64).tolist() if n >= SMALL_SET else None,
                shingles.view(np.int64).tolist() if n * MIN_SIMILARITY <= SMALL_SET * 100 else None,
            )

        return each

    return map_texts(
        _texts(docs),
        "doc_id bigint, n_shingles int, set_digest binary, bands array<bigint>, small_set array<bigint>", start,
    )


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """doc_id, n (set size), key and short: the rarest shingles of each set in `sets`
    (doc_id, shingles) that another one has too.

    Two linked sets share so many shingles that, in any common order, they share one of
    the first few. Ordered by rarity, passages that many documents quote come last. The
    smaller set of a linked pair needs fewer of them; `short` marks those.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("key"))
    seen = materialize(each.groupBy("key").agg(F.count("*").alias("seen")), "shingle_counts")
    ordered = each.join(seen, "key").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("seen", "key"))).alias("ordered")
    ).withColumn("n", F.size("ordered"))
    # Common shingles: at least this share of the larger set, and this one of the smaller.
    larger, smaller = (
        F.col("n") - F.ceil(F.col("n") * part / whole).cast("int") + 1
        for part, whole in ((MIN_SIMILARITY, 100), (2 * MIN_SIMILARITY, 100 + MIN_SIMILARITY))
    )
    return (
        ordered.select("doc_id", "n", smaller.alias("few"), F.posexplode(F.slice("ordered", F.lit(1), larger)))
        .where("col.seen > 1").select("doc_id", "n", "col.key", (F.col("pos") < F.col("few")).alias("short"))
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), ascii_lower(F.col("text")).alias("text"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """doc_id and the sorted shingle hashes as bytes."""
    def start() -> Callable:
        hashes = SubstringHashes()
        return lambda doc_id, text: (doc_id, shingle_hashes(text.encode(), hashes).tobytes())

    return map_texts(texts, "doc_id bigint, shingles binary", start)


def _similar(a: int, b: int, left: bytes, right: bytes) -> tuple:
    x, y = np.frombuffer(left, U64), np.frombuffer(right, U64)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return a, b, 100 * common >= MIN_SIMILARITY * (len(x) + len(y) - common)


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return map_texts(both, "a bigint, b bigint, linked boolean", lambda: _similar).where("linked").select("a", "b")


def link_documents(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """doc_id and component_id of the documents that are linked with others.

    `keyed` has one row per different set: doc_id, bands and small_set.
    """
    small = keyed.where("small_set is not null").select("doc_id", F.col("small_set").alias("shingles"))
    buckets = materialize(
        keyed.select("doc_id", F.explode("bands").alias("key")).unionByName(rarest_shingles(small).select("doc_id", "key")),
        "keys",
    )
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met_rows = materialize(buckets.join(shared, "key"), "buckets")
    discard(buckets)
    # A document that meets many others is likely to be the one that they were made from.
    met = met_rows.groupBy("doc_id").agg(F.sum("n").alias("met"))
    rows = materialize(met_rows.drop("n").join(met, "doc_id"), "buckets")
    discard(met_rows)
    ids = rows.select("doc_id").distinct()
    sets = materialize(shingle_sets(join_texts(_texts(docs), ids, "doc_id", "left_semi")), "shingle_sets")
    # First every document meets the most central one of all its buckets, which joins most groups.
    centre = rows.groupBy("key").agg(F.max(F.struct("met", "doc_id")).alias("centre"))
    compared = materialize(
        rows.join(materialize(centre, "stars"), "key").groupBy("doc_id").agg(F.max("centre")["doc_id"].alias("centre"))
        .where("doc_id != centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct(),
        "pairs",
    )
    links = materialize(confirm(compared, sets), "links")
    labels, centres = connected_components(links), 1
    # Whoever shares a bucket with another component might still be linked with it. Among
    # these, only sets that share one of their rarest shingles can be.
    left = _in_several_components(rows, labels).select("doc_id").distinct()
    rows = _still_open(rarest_shingles(_unpacked(sets.join(left, "doc_id", "left_semi"))), labels)
    while not rows.isEmpty():
        by_rank = Window.partitionBy("key").orderBy("n", "doc_id")
        stars = materialize(
            rows.where("short").withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= centres).select(
                "key", F.col("doc_id").alias("centre"), F.col("n").alias("centre_n"),
                F.col("component_id").alias("centre_component"),
            ),
            "stars",
        )
        pairs = materialize(
            # The centre is the smaller set of the pair. Of equally large ones, both are short.
            rows.join(stars, "key").where(
                f"component_id != centre_component and 100 * centre_n >= {MIN_SIMILARITY} * n"
                " and (n > centre_n or n = centre_n and short)"
            ).select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
            .distinct().join(compared, ["a", "b"], "left_anti"),
            "pairs",
        )
        compared = compared.unionByName(pairs)
        found = materialize(confirm(pairs, sets), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            labels = connected_components(links)
        # Centres are taken from the smallest on, so no set that is left has to meet them again.
        met_all = stars.select("key", F.col("centre").alias("doc_id"))
        rows = _still_open(rows.join(met_all, ["key", "doc_id"], "left_anti"), labels)
        centres *= MORE_CENTRES
    return labels


def _unpacked(sets: DataFrame) -> DataFrame:
    """`shingle_sets` with arrays instead of bytes."""
    return map_texts(
        sets, "doc_id bigint, shingles array<bigint>", lambda: lambda doc_id, s: (doc_id, np.frombuffer(s, np.int64))
    )


def _in_several_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of buckets whose documents lie in several components."""
    labelled = rows.drop("component_id").join(labels, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    several = labelled.groupBy("key").agg(
        F.min("component_id").alias("low"), F.max("component_id").alias("high")
    ).where("low < high").select("key")
    return labelled.join(several, "key", "left_semi")


def _still_open(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """As `_in_several_components`, without buckets in which no centre is left."""
    found = materialize(_in_several_components(rows, labels), "buckets")
    return found.join(found.where("short").select("key").distinct(), "key", "left_semi")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Words are runs without white space, lower-cased in A-Z only. A text with fewer than
    five words is one shingle; one without words has none and is linked with nothing.
    component_id is the smallest doc_id that links lead to, and the document with that
    id is the one to keep. Rows that repeat a doc_id are kept or dropped together; a row
    with a null doc_id is kept by itself. Other columns are ignored.
    """
    signed = materialize(signatures(docs), "signatures")
    # Equal sets are linked whatever their number: only their smallest doc_id goes on.
    first = materialize(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_digest").agg(
            F.min("doc_id").alias("first_id")
        ),
        "equal_sets",
    )
    keyed = signed.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    labels = link_documents(docs, keyed)
    found = materialize(
        first.join(labels, F.col("first_id") == F.col("doc_id"), "left").select(
            "set_digest", F.coalesce("component_id", "first_id").alias("found")
        ),
        "set_components",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return signed.join(found, "set_digest", "left").select(
        "doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
