"""Vector search, spelling variants and periodic runs against brute force on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podiumkit.llm import periodic_runs, spelling_variants, textops, vector_search

VECTORS = "vec_id bigint, embedding array<float>, score string, rank int"


def vector_table(spark, vectors):
    """Vectors with further columns that are named like the result's."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], VECTORS)


def best_of(vectors, queries, k):
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors}
    out = set()
    for q in queries:
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        out |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order[:k])}
    return out


@pytest.mark.parametrize("k", [1, 7, 500])
def test_matches_equal_brute_force_with_many_ties(spark, monkeypatch, k):
    # Few blocks' rows and bins, so that several of each are needed; a third of all vectors are equal.
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_search, "BINS", 8)
    rng = np.random.default_rng(4)
    vectors = [(i, [0.5, -0.25, 1.0] if i % 3 == 0 else rng.normal(size=3).tolist()) for i in range(150)]
    table = vector_table(spark, vectors).repartition(3)
    got = vector_search.top_matches(table, table.filter("vec_id % 10 = 0"), k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == best_of(vectors, range(0, 150, 10), k)


def test_odd_vectors_take_no_part(spark):
    odd = [(1, None), (None, [1.0]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("inf")])]
    good = [(5, [1.0, 1.0]), (6, [2.0]), (7, [-1.0, 3.0]), (7, [-1.0, 3.0]), (8, [])]
    table = vector_table(spark, odd + good)
    got = {tuple(r) for r in vector_search.top_matches(table, table, 2, scale=1).filter("query_id IN (5, 7)").collect()}
    assert got == {(5, 1, 6, 2), (5, 2, 7, 2), (7, 1, 5, 2), (7, 2, 8, 0)}
    assert vector_search.top_matches(table, vector_table(spark, odd), 2).count() == 0
    assert vector_search.top_matches(vector_table(spark, []), table, 2).count() == 0


def test_scores_beyond_exact_doubles_stay_exact():
    large = np.array([[2.0**40 + 1, 1.0]])
    assert vector_search.scores(large, np.array([[2.0**20, 1.0]])).tolist() == [[2**60 + 2**20 + 1]]
    assert vector_search.scores(large, large).tolist() == [[vector_search.LARGEST_SCORE]]


def edits(word, letters):
    """All strings one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_variants_equal_brute_force(spark):
    rng = random.Random(8)
    counts = Counter()
    for _ in range(600):
        counts["".join(rng.choice("abé") for _ in range(rng.randint(5, 8)))] += rng.choice([1, 4, 30, 200, 2000])
    rows = [*counts.items(), (None, 9), ("abcdefg", None)]
    table = spark.createDataFrame([(w, n, "x", "y") for w, n in rows], "word string, n bigint, form string, head string")
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in edits(w, "abé") if v in kept] for w in kept}
    first = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in first.items() if kept[v] >= 5 * kept[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    want = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert len({root(w) for w in form}) < len(form) and any(form.get(v) for v in form.values())
    assert {tuple(r) for r in spelling_variants.group_variants(table).collect()} == want


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Über-ÜBER über2x", None, "", "İx ab ab AB"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert got == {"Über": 2, "über": 1, "x": 2, "ab": 3}
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def runs_by_hand(words):
    out, seen = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and (start, length) not in seen:
                seen.add((start, length))
                out.append((start, length, period))
            start = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(2), []
    for i in range(120):
        words = []
        while len(words) < 150:
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
            words += unit * rng.choice([1, 1, 3, 5, 9]) + unit[: rng.randint(0, len(unit))]
        texts.append(" ".join(words))
    texts += [" ".join("a" * 3000), " ".join("ab" * 12), " ".join("a" * 23), "", None, "\t \n"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, length int")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    total = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = runs_by_hand(words)
        dropped = {at for start, length, period in want for at in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == want and got[i].n_words == len(words), i
        assert got[i].collapsed_text == " ".join(w for at, w in enumerate(words) if at not in dropped)
        total += len(want)
    assert total > 200


def test_the_strongest_run_is_reported(spark):
    text = " ".join(["x", *"ab" * 15, "y", *"c" * 24, "z", *"d" * 24])
    docs = spark.createDataFrame([(1, text), (2, "no runs"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.strongest_runs(docs).collect()}
    assert tuple(got[1])[1:6] == (3, 32, 24, 1, 24_000)
    assert tuple(got[2])[1:6] == (0, None, None, None, None) and got[None].n_runs == 0
    assert got[2].runs_sha256 == got[None].collapsed_sha256 and periodic_runs.strongest_runs(docs.limit(0)).count() == 0


def test_suffixes_are_ordered_by_what_they_share():
    symbols = np.array([3, 1, 3, 1, 2], np.uint64)
    order = periodic_runs.suffix_order(symbols)
    assert [tuple(symbols[p:]) for p in order] == sorted(tuple(symbols[p:]) for p in order)
    assert periodic_runs.shared_beginnings(textops.mix(symbols), order[:-1], order[1:]).tolist() == [1, 0, 0, 2]
