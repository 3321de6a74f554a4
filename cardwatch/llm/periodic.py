"""Stretches of text that repeat the same words over and over, found in compressed form.

A run is a stretch of words in which every word equals the one `period` places before it,
long enough to be no accident. Each text is compressed by Re-Pair: the most frequent pairs
of neighbouring symbols become new symbols, round by round, until no pair is frequent. A
run inside a text lies either across the place where some symbol's two parts meet, or
across two symbols that are left at the end. So runs are looked for at those places only,
once for each different symbol, and then copied to all places where the symbol stands.
A copy that the words around it extend is part of a longer run, which replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_texts
from cardwatch.llm.rolling import U64, mix

# A run has at least so many words, and repeats its period at least so many times.
MIN_WORDS = 6
MIN_REPEATS = 4
# A run holds some pair of neighbours at least three times, so rarer pairs stay as they are.
MIN_PAIRS = 3

FOUND = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class Grammar:
    """A text compressed by Re-Pair.

    Per symbol that stands for a pair: `first`, the places (start, meeting point, end) of
    its first occurrence, and in `symbol` and `place` all its occurrences, by symbol.
    `top` holds the starts of the symbols that are left.
    """

    def __init__(self, ids: np.ndarray):
        at, names = np.arange(len(ids) + 1), int(ids.max(initial=0)) + 1
        first, symbols, places, found = [], [], [], 0
        while len(ids) >= MIN_PAIRS:
            pairs, which, counts = np.unique(ids[:-1] * names + ids[1:], return_inverse=True, return_counts=True)
            most = counts.max()
            if most < MIN_PAIRS:
                break
            # All pairs that are at least half as frequent as the first one are replaced in one round.
            # Equally frequent ones come in a mixed order, so that neighbours do not wait in a row.
            rank = np.empty(len(pairs), np.int64)
            rank[np.lexsort((mix(pairs.view(U64)), -counts))] = np.arange(len(pairs))
            rank = rank[which]
            chosen = self._without_overlaps(rank, counts[which] >= max(MIN_PAIRS, (most + 1) // 2))
            chosen &= np.bincount(which[chosen], minlength=len(pairs))[which] > 1
            heads = np.flatnonzero(chosen)
            _, leading, new = np.unique(which[heads], return_index=True, return_inverse=True)
            leading = heads[leading]
            first.append(np.stack([at[leading], at[leading + 1], at[leading + 2]], axis=1))
            symbols.append(new + found)
            places.append(at[heads])
            ids = ids.copy()
            ids[heads] = names + new
            stays = np.append(True, ~chosen)
            ids, at = ids[stays], at[np.append(stays, True)]
            names += len(leading)
            found += len(leading)
        self.top = at[:-1]
        self.first = np.concatenate(first) if first else np.empty((0, 3), np.int64)
        symbol = np.concatenate(symbols) if symbols else np.empty(0, np.int64)
        order = np.argsort(symbol, kind="stable")
        self.symbol = symbol[order]
        self.place = np.concatenate(places)[order] if places else symbol

    @staticmethod
    def _without_overlaps(rank: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Of pairs that share a symbol, the one of the better rank; of equal ones in a row, every second."""
        places = np.arange(len(rank))
        starts = np.append(True, rank[1:] != rank[:-1])
        chosen = wanted & ((places - np.maximum.accumulate(np.where(starts, places, 0))) % 2 == 0)
        both = chosen[:-1] & chosen[1:]
        lost = np.zeros(len(rank), bool)
        lost[1:] = both & (rank[:-1] < rank[1:])
        lost[:-1] |= both & (rank[:-1] > rank[1:])
        return chosen & ~lost


class Stretches:
    """Names for all stretches of 1, 2, 4 and so on words; equal stretches have one name."""

    def __init__(self, ids: np.ndarray):
        self.names, width = [np.unique(ids, return_inverse=True)[1]], 1
        while 2 * width < len(ids):
            last = self.names[-1]
            self.names.append(np.unique(last[:-width] * len(ids) + last[width:], return_inverse=True)[1])
            width *= 2

    def common(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many words agree from two places on, until the right one reaches `limit`
        (forward), or before them, until the left one does."""
        length = np.zeros(len(left), np.int64)
        for names, width in [(n, 1 << k) for k, n in enumerate(self.names)][::-1]:
            if forward:
                a, b = left + length, right + length
                fits = b + width <= limit
            else:
                a, b = left - length - width, right - length - width
                fits = a >= limit
            same = fits.copy()
            same[fits] = names[a[fits]] == names[b[fits]]
            length += same * width
        return length


    def matches(self, lo: np.ndarray, at: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, ...]:
        """Places (entry, left, right) from which runs across `at`, between `lo` and `hi`, can be read.

        On one side of `at` a run holds its period twice. So for a period of `width` to
        twice as many words, the `width` words next to `at` stand there once more, one
        period further. `entry` is the number of the place in `at`.
        """
        found, size = [], len(self.names[0])
        for level, names in enumerate(self.names):
            width = 1 << level
            entry = np.flatnonzero(hi - lo >= max(MIN_WORDS, MIN_REPEATS * width))
            if not len(entry):
                break
            by_name = np.sort(names * size + np.arange(len(names)))
            begin, end = at[entry], hi[entry] - width
            after = self._places(by_name, names, size, begin, begin + width, np.minimum(begin + 2 * width - 1, end), begin <= end)
            begin, end = at[entry] - width, lo[entry]
            before = self._places(by_name, names, size, begin, np.maximum(begin - 2 * width + 1, end), begin - width, begin >= end)
            found.append((entry[after[0]], after[1], after[2]))
            found.append((entry[before[0]], before[2], before[1]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (at[:0],) * 3

    @staticmethod
    def _places(by_name, names, size, here, first, last, inside) -> tuple[np.ndarray, ...]:
        """Where the words from `here` on stand again between `first` and `last`."""
        rows = np.flatnonzero(inside & (first <= last))
        name = names[here[rows]] * size
        begin = np.searchsorted(by_name, name + first[rows])
        counts = np.searchsorted(by_name, name + last[rows], "right") - begin
        source = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(source)) - (np.cumsum(counts) - counts)[source]
        return rows[source], here[rows[source]], by_name[begin[source] + within] % size


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The different runs (start, length, period), without parts of others."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reached = np.maximum.accumulate(end + period * (end.max() + 1))
    whole = np.append(True, np.diff(reached) > 0)
    runs = np.stack([start, end - start, period], axis=1)[whole]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(ids: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word numbers, as rows (start, length, period) by start."""
    none = np.empty((0, 3), np.int64)
    grammar = Grammar(ids)
    if not len(grammar.first):
        return none
    n, inner = len(ids), len(grammar.first)
    top = grammar.top[1:]
    lo = np.concatenate([grammar.first[:, 0], np.zeros(len(top), np.int64)])
    at = np.concatenate([grammar.first[:, 1], top])
    hi = np.concatenate([grammar.first[:, 2], np.full(len(top), n)])
    stretches = Stretches(ids)
    entry, left, right = stretches.matches(lo, at, hi)
    start = left - stretches.common(left, right, lo[entry], forward=False)
    end = right + stretches.common(left, right, hi[entry], forward=True)
    period = right - left
    long = np.flatnonzero(end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
    if not len(long):
        return none
    # A stretch also has the multiples of its smallest period.
    order = long[np.lexsort((period[long], end[long], start[long], entry[long]))]
    entry, start, end, period = entry[order], start[order], end[order], period[order]
    new = np.append(True, np.any([np.diff(entry), np.diff(start), np.diff(end)], axis=0))
    entry, start, end, period = entry[new], start[new], end[new], period[new]
    # Copy what lies in a symbol to all its occurrences.
    copies = np.ones(len(entry), np.int64)
    inside = entry < inner
    begin = np.searchsorted(grammar.symbol, entry[inside])
    copies[inside] = np.searchsorted(grammar.symbol, entry[inside], "right") - begin
    shift = np.zeros(copies.sum(), np.int64)
    source = np.repeat(np.arange(len(entry)), copies)
    first = np.cumsum(copies) - copies
    copied = inside[source]
    number = np.arange(len(source)) - first[source]
    origin = np.zeros(len(entry), np.int64)
    origin[inside] = begin
    shift[copied] = grammar.place[origin[source[copied]] + number[copied]] - lo[entry[source[copied]]]
    return _longest(start[source] + shift, end[source] + shift, period[source])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_words, runs (start, length, period; words are
    numbered from 0) by start and period, and collapsed, the text with one period of each
    run left and its words joined by one space.

    Words are runs of characters without white space and compare exactly. A null or empty
    text has no words and an empty collapsed text. Repeated rows each get a row, null ids
    stay null, and other columns are ignored.
    """
    def start() -> Callable:
        def each(doc_id, text):
            words = (text or "").encode().split()
            numbers: dict[bytes, int] = {}
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
            # Without three words used three times there is no pair used three times.
            runs = find_runs(ids) if len(words) - len(numbers) >= MIN_PAIRS - 1 else []
            if len(runs):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(change, runs[:, 0] + runs[:, 1], 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            found = [{"start": s, "length": n, "period": p} for s, n, p in np.asarray(runs).tolist()]
            return doc_id, len(ids), found, b" ".join(words).decode()

        return each

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_texts(texts, FOUND, start)


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first, then the one
    with the smallest period. Null without runs."""
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r.alias("run"),
    ))
    return F.array_max(ranked)["run"]
