"""Scores of texts under a class-based bigram model of words.

The probability of a word is that of its class after the class before it, times that of
the word within its class. Classes come from exchange clustering: words move, round by
round, to the class that makes the text as a whole most probable.

Every word of the corpus is counted, and its count is used as it is. Words with a fair
share of the text move by themselves; the number of such words is bounded, so every task
can hold them. All others move together with the rare words that end in the same two
bytes, and their counts reach the texts that use them by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import ascii_lower, map_texts, words
from cardwatch.session import discard, materialize

CLASSES = 64
ROUNDS = 10
# Words with more than one in so many tokens are known to all tasks, or move by themselves.
LISTED_SHARE = 1 << 20
MOVING_SHARE = 1 << 16
ENDINGS = 1 << 16
# What is added to every word's count, and how many tokens the classes' own frequency is worth.
ADDED = 0.1
CLASS_TOKENS = 5.0
# The token after the last word of a text. Nothing else is an empty word.
END = b""
# Different words that a task counts before it hands them over.
COUNTED_AT_ONCE = 1_000_000


def count_words(texts: DataFrame) -> DataFrame:
    """word (bytes) and n over all texts, one END per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words(text.as_py()))
                counts[END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield handed_over(counts)
                    counts.clear()
        yield handed_over(counts)

    def handed_over(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    return texts.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Codes:
    """Numbers for words: listed ones have their own, the others one per ending.

    `counts` has the listed words' counts by number, the most frequent first.
    """

    def __init__(self, listed: list[tuple[bytes, int]]):
        listed = sorted(listed, key=lambda w: (-w[1], w[0]))
        self.numbers = {word: i for i, (word, _) in enumerate(listed, 1)}
        self.counts = np.array([0, *(n for _, n in listed)], np.int64)
        self.size = len(self.counts) + ENDINGS

    def of(self, found: list[bytes]) -> np.ndarray:
        number, first = self.numbers.get, len(self.counts)
        return np.array([number(w) or first + int.from_bytes(w[-2:], "little") for w in found], np.int32)

    def rare(self, found: list[bytes]) -> list[bytes]:
        return [w for w in found if w not in self.numbers]


def encode_words(texts: DataFrame, codes: Codes) -> DataFrame:
    """row (a new number), doc_id, held_out, codes of the tokens, and the rare words among them."""
    def start() -> Callable:
        def each(doc_id, held_out, text):
            found = [*words(text), END]
            return doc_id, held_out, codes.of(found), codes.rare(found)

        return each

    schema = "doc_id bigint, held_out boolean, codes array<int>, rare array<binary>"
    return map_texts(texts, schema, start).withColumn("row", F.monotonically_increasing_id())


def neighbours(encoded: DataFrame, moving: np.ndarray, end: int) -> DataFrame:
    """unit and its neighbours (after, other, n): what stands beside each moving unit, and how often.

    `moving` gives the unit of each code, `end` the unit of END.
    """
    size = int(moving.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = moving[batch["codes"].flatten().to_numpy()]
            pairs, n = np.unique(np.append(end, units[:-1]) * size + units, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((pairs // size).astype(np.int32)), pa.array((pairs % size).astype(np.int32)), pa.array(n)],
                ["first", "second", "n"],
            )

    pairs = encoded.select("codes").mapInArrow(run, "first int, second int, n bigint")
    pairs = pairs.groupBy("first", "second").agg(F.sum("n").alias("n"))
    sides = F.array(
        F.struct(F.col("first").alias("unit"), F.lit(True).alias("after"), F.col("second").alias("other"), "n"),
        F.struct(F.col("second").alias("unit"), F.lit(False).alias("after"), F.col("first").alias("other"), "n"),
    )
    # A unit has at most as many neighbours as there are units.
    return pairs.select(F.inline(sides)).groupBy("unit").agg(F.collect_list(F.struct("after", "other", "n")).alias("beside"))


def _beside(batch: pa.RecordBatch, classes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's units, how often each of `k` classes stands before and after each (by
    row), and how often a unit follows itself."""
    units, lists = batch["unit"].to_numpy(), batch["beside"]
    rows = np.repeat(np.arange(len(units)), lists.value_lengths().to_numpy())
    after, other, n = (lists.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("after", "other", "n"))
    itself = units[rows] == other
    place = (rows * 2 + after) * k + classes[other]
    seen = np.bincount(place, n * ~itself, len(units) * 2 * k).reshape(-1, 2, k)
    return units, seen, np.bincount(rows, n * (itself & after), len(units))


def class_pairs(beside: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each class follows each other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            units, seen, twice = _beside(batch, classes, k)
            np.add.at(total, classes[units], seen[:, 1])
            np.add.at(total, (classes[units], classes[units]), twice)
        first, second = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first), pa.array(second), pa.array(total[first, second].astype(np.int64))], ["first", "second", "n"]
        )

    counted = beside.mapInArrow(run, "first bigint, second bigint, n bigint").groupBy("first", "second").agg(F.sum("n").alias("n"))
    pairs = np.zeros((k, k))
    for first, second, n in counted.collect():
        pairs[first, second] = n
    return pairs


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(pairs: np.ndarray, own: int, before: np.ndarray, after: np.ndarray, twice: float) -> int:
    """The class in which a unit makes the text most probable; its own one if that is as good.

    `before` and `after` say how often the unit has each class beside it, itself left out,
    and `twice` how often it follows itself.
    """
    rest = pairs.copy()
    rest[:, own] -= before
    rest[own] -= after
    rest[own, own] -= twice
    every = np.arange(len(pairs))
    gain = _xlogx(rest + before[:, None]) - _xlogx(rest) + (_xlogx(rest + after) - _xlogx(rest)).T
    # Where a class meets itself, both changes fall on one count.
    own_pairs = rest[every, every]
    gain[every, every] = _xlogx(own_pairs + before + after + twice) - _xlogx(own_pairs)
    total = gain.sum(axis=0)
    for margin, n in ((rest.sum(axis=0), before.sum() + twice), (rest.sum(axis=1), after.sum() + twice)):
        total -= _xlogx(margin + n) - _xlogx(margin)
    best = int(total.argmax())
    return best if total[best] > total[own] + 1e-6 else own


def exchange(beside: DataFrame, classes: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes after some rounds of exchange, and how often each follows each other one.

    All units of a round choose by the counts at its start. Half of them take turns, so
    that words that belong together do not swap places for ever.
    """
    pairs = class_pairs(beside, classes, k)
    for turn in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], turn=turn, pairs=pairs, classes=classes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                units, seen, twice = _beside(batch, classes, k)
                moved = [
                    (int(u), best_class(pairs, classes[u], seen[i, 0], seen[i, 1], twice[i]))
                    for i, u in enumerate(units) if (int(u) * 0x9E3779B1 >> 16) % 2 == turn % 2
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([u for u, _ in moved], pa.int32()), pa.array([c for _, c in moved], pa.int32())], ["unit", "class"]
                )

        classes = classes.copy()
        for unit, best in beside.mapInArrow(run, "unit int, class int").collect():
            classes[unit] = best
        pairs = class_pairs(beside, classes, k)
    return classes, pairs


def transitions(pairs: np.ndarray) -> np.ndarray:
    """log10 of each class's probability after each other one."""
    alone = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))
    return np.log10((pairs + CLASS_TOKENS * alone) / (pairs.sum(axis=1, keepdims=True) + CLASS_TOKENS))


def score_texts(docs: DataFrame, held_out: Column, k: int = CLASSES, rounds: int = ROUNDS) -> DataFrame:
    """One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score and perplexity.

    The model learns `k` classes from the rows for which `held_out` is not true. Words are runs of
    characters without white space, lower-cased in A-Z only, and every text ends with one
    more token. `score` is the log10 probability of the text, `base_score` the one by word
    counts alone, and `n_known` says how many tokens the model has learned. A null text is
    empty. Repeated rows each count and each get a row; other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(held_out, F.lit(False)).alias("held_out"), ascii_lower(F.col("text")).alias("text")
    )
    counts = materialize(count_words(texts.where("not held_out")), "word_counts")
    tokens, known = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most LISTED_SHARE words can have so large a share.
    codes = Codes([(bytes(w), n) for w, n in counts.where(F.col("n") * LISTED_SHARE > tokens).collect()])
    encoded = materialize(encode_words(texts, codes), "encoded_words")

    # Units: words with a large share, and endings for all others.
    listed = len(codes.counts)
    moving = np.arange(codes.size)
    for word, number in codes.numbers.items():
        if codes.counts[number] * MOVING_SHARE <= tokens:
            moving[number] = listed + int.from_bytes(word[-2:], "little")
    _, moving = np.unique(moving, return_inverse=True)
    end = codes.of([END])
    beside = materialize(neighbours(encoded.where("not held_out"), moving, int(moving[end[0]])), "word_neighbours")
    classes, pairs = exchange(beside, np.arange(moving.max() + 1) % k, k, rounds)
    discard(beside)
    class_of = classes[moving]

    # Tokens and different words by class. Rare words are counted by ending.
    in_class = np.bincount(class_of[:listed], codes.counts, k)
    different = np.bincount(class_of[1:listed], minlength=k).astype(float)
    rare = counts.where(F.col("n") * LISTED_SHARE <= tokens)
    for ending, n, n_words in rare.groupBy(F.substring("word", -2, 2)).agg(F.sum("n"), F.count("*")).collect():
        c = class_of[listed + int.from_bytes(ending, "little")]
        in_class[c] += n
        different[c] += n_words
    share = np.log10(in_class + ADDED * (different + 1))
    after = transitions(pairs)
    counted = np.zeros(codes.size)
    counted[1:listed] = np.log10(codes.counts[1:] + ADDED)

    def start() -> Callable:
        def each(row, doc_id, held_out, found):
            found = np.array(found)
            c = class_of[found]
            path = after[np.append(class_of[end], c[:-1]), c].sum() - share[c].sum()
            return row, doc_id, held_out, len(found), int((found < listed).sum()), counted[found].sum(), path

        return each

    scored = map_texts(
        encoded.select("row", "doc_id", "held_out", "codes"),
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_listed bigint, counted double, path double", start,
    )
    # The counts of rare words, summed by text.
    uses = encoded.select(F.col("row").alias("used_in"), F.explode("rare").alias("word"))
    looked_up = uses.join(rare.hint("shuffle_hash"), "word", "left").groupBy("used_in").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_counted"), F.count("n").alias("n_rare")
    )
    base = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return scored.join(looked_up, F.col("row") == F.col("used_in"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (base - F.col("n_tokens") * float(np.log10(tokens + ADDED * (known + 1)))).alias("base_score"),
        (base + F.col("path")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
