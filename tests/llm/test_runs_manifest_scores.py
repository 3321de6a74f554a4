"""Periodic runs, dataset proofs and language-model scores, on small rows made up for these tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import class_model, manifest, periodic

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_runs(words):
    """Every stretch that keeps a period, found by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def circling_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.choice([0, 1, 6, 7, 12, 40, 90]))]
    for _ in range(rng.randrange(3)):
        if words:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(start, rng.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
    return words * rng.choice([1, 1, 1, 2, 5])


def test_runs_equal_plain_comparison():
    rng = random.Random(3)
    for _ in range(3000):
        words = circling_words(rng)
        assert [tuple(r) for r in np.asarray(periodic.find_runs(np.array(words, np.int64))).tolist()] == plain_runs(words)


def test_runs_of_very_repetitive_long_texts():
    rng = random.Random(4)
    assert periodic.find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    few = np.array([rng.randrange(2) for _ in range(60_000)])
    assert len(periodic.find_runs(few)) > 1000


def test_periodic_runs_of_odd_rows(spark):
    rows = [
        (1, "a b a b a b a b c", "en", None, None, "clash", 1), (1, "a b a b a b a b c", "en", None, None, "clash", 1),
        (None, "x\nx\tx x  x x", None, None, None, None, None), (2, None, None, None, None, None, None),
        (3, " \n", None, None, None, None, None), (4, "é " * 7, None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    best = periodic.strongest_run(F.col("runs"))
    got = periodic.periodic_runs(docs).select("doc_id", "n_words", "collapsed", best["start"], best["length"], best["period"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, 9, "a b c", 0, 8, 2), (1, 9, "a b c", 0, 8, 2), (None, 6, "x", 0, 6, 1), (2, 0, "", None, None, None),
        (3, 0, "", None, None, None), (4, 7, "é", 0, 7, 1),
    ], key=str)
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def plain_tree(items, proofs):
    """Fold (digest, members) in eights; every member's proof gains the digests beside its node."""
    while len(items) > 1:
        above = []
        for i in range(0, len(items), 8):
            run = items[i : i + 8]
            for at, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append((at, "".join(d for j, (d, _) in enumerate(run) if j != at)))
            above.append((_sha(*[d for d, _ in run]), [m for _, members in run for m in members]))
        items = above
    return items[0]


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_proofs_equal_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    langs = ["en"] * 600 + [None] * 9 + ["de"] * 64 + ["é"] + [f"l{i}" for i in range(10)]
    leaves = [(i, lang, _sha(str(i), str(lang))) for i, lang in enumerate(langs)]
    rng.shuffle(leaves)
    got = manifest.prove_rows(spark.createDataFrame(leaves, "doc_id bigint, lang string, leaf string"), levels=levels)
    got = got.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof")))
    proofs, groups = {i: [] for i, _, _ in leaves}, {}
    for i, lang, leaf in sorted(leaves):
        groups.setdefault(lang, []).append((leaf, [i]))
    roots = [plain_tree(groups[g], proofs) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    subroots = {i: digest for digest, members in roots for i in members}
    root = plain_tree(roots, proofs)[0]
    rows = got.collect()
    assert len(rows) == len(leaves)
    for r in rows:
        assert (r["root"], r["folded"], r["subroot"]) == (root, root, subroots[r["doc_id"]])
        assert [(s["at"], s["siblings"]) for s in r["proof"]] == proofs[r["doc_id"]]


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = [(i, t, "en", None, None, None, 1) for i, t in enumerate(["A", None, "", "A", "b"])]
    # Repeated rows, and one without an id.
    rows += [rows[0], (None, "A", None, None, None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    values = [F.col(c) for c in manifest.COLUMNS]
    leaves = docs.withColumns({
        "leaf": manifest.row_digest(*values), "changed": manifest.row_digest(*values[:-1], F.lower("text")),
    })
    proved = manifest.prove_rows(leaves)
    assert proved.columns == [*leaves.columns, "subroot", "root", "proof"]
    got = proved.select("text", *[
        (manifest.folded_root(F.col(c), F.col("proof")) == F.col("root")).alias(c) for c in ("leaf", "changed")
    ]).collect()
    assert len(got) == len(rows)
    assert all(r["leaf"] and r["changed"] == (r["text"] != "A") for r in got)
    assert manifest.prove_rows(leaves.limit(0)).count() == 0
    one = manifest.prove_rows(leaves.limit(1)).first()
    assert one["root"] == one["subroot"] == one["leaf"] and one["proof"] == []


def test_row_digest_marks_nulls_and_lengths(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a int, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == _sha("2:12", "-", "2:é", "0:")


@pytest.fixture(scope="module")
def two_languages():
    """Made-up texts in two vocabularies whose words take turns by kind."""
    rng = random.Random(9)
    kinds = [[f"{v}{k}{i}" for i in range(30)] for v in "xy" for k in "ab"]
    texts = []
    for i in range(400):
        first = 2 * (i % 2)
        texts.append(" ".join(rng.choice(kinds[first + j % 2]) for j in range(rng.randrange(60))))
    return [*texts, None, "", "Xa1 XA1\nnever-seen", "long " * 20_000]


def test_scores(spark, two_languages):
    rows = [(i, t, None, None, None, None, 1) for i, t in enumerate(two_languages)] + [(None, "xa1", None, None, None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = class_model.score_texts(docs, F.col("doc_id") % 4 == 2, k=8).collect()
    tokens = {i: (t or "").lower().split() + [""] for i, t, *_ in rows}
    held_out = {i: i is not None and i % 4 == 2 for i in tokens}
    counts = Counter(w for i, found in tokens.items() if not held_out[i] for w in found)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        found = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in found)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out[r["doc_id"]], len(found), total)
        assert r["n_known"] == sum(w in counts for w in found)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert math.isclose(r["perplexity"], 10 ** (-r["score"] / len(found)), rel_tol=1e-9)
    # Knowing the kind of word that follows must halve the perplexity of unseen texts at least.
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 400]
    n = sum(r["n_tokens"] for r in unseen)
    assert sum(r["score"] for r in unseen) / n > sum(r["base_score"] for r in unseen) / n + math.log10(2)


def test_scores_are_probabilities(spark, two_languages):
    """Over all words that may follow, seen and unseen, probabilities add up to one."""
    learned = [(i, t) for i, t in enumerate(two_languages[:40])]
    vocabulary = sorted({w for _, t in learned for w in t.split()})
    # A text of one word w has P(w) P(end | w); texts "w" and "w v" differ by P(v | w) P(end | v) / P(end | w).
    pairs = np.array([[3.0, 1.0], [0.0, 5.0]])
    padded = np.zeros((class_model.CLASSES,) * 2)
    padded[:2, :2] = pairs
    assert np.allclose((10 ** class_model.transitions(padded)).sum(axis=1), 1)
    docs = spark.createDataFrame(learned + [(1000 + i, w) for i, w in enumerate(vocabulary)], "doc_id bigint, text string")
    scored = class_model.score_texts(docs, F.col("doc_id") >= 1000, rounds=2)
    total = scored.where("doc_id >= 1000").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0 < total < 1


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    assert class_model.score_texts(docs.limit(0), F.lit(False)).count() == 0
    rows = class_model.score_texts(docs, F.lit(True)).collect()
    assert {(r["n_known"], r["train_tokens"]) for r in rows} == {(0, 0)}
    assert all(math.isfinite(r["score"]) and abs(r["base_score"]) < 1e-9 for r in rows)
