"""Spelling variants, exact search and whitening against brute force. Words and vectors are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadloom.llm import spelling, top_k, vectors, whitening


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_words(seed: int, size: int) -> dict[str, int]:
    """Words over few letters, so that many are near each other, with repeated bigrams and accents."""
    draw = random.Random(seed)
    words = {"".join(draw.choice("abné") for _ in range(draw.randint(6, 9))) for _ in range(size)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "ababababa", "ÿÀ×÷éé", "ÿÀ×÷é", "b" * 300, "b" * 299}
    return {w: draw.choice((5, 6, 30, 200, 5000)) for w in words if len(w) >= 6}


def test_spelling_variants_match_brute_force(spark):
    words = made_words(1, 500)
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(5))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == want
    assert any(root(w) != form[w] for w in form)


@given(st.lists(st.integers(1, 9), min_size=3, max_size=12))
@settings(max_examples=200, deadline=None)
def test_pivots_are_the_rarest_pair_that_does_not_overlap(uses):
    grams = list(enumerate(uses))
    first, second = spelling.pivots(grams)
    assert second - first >= 2
    assert uses[first] + uses[second] == min(a + b for (i, a), (j, b) in itertools.combinations(grams, 2) if j - i >= 2)


def test_words_are_whole_runs_and_only_ascii_letters_are_lowered(spark):
    texts = [("Harbour HARBOUR harbour1harbour É" + "tudes études",), (None,), ("",), ("harbour x-short",)]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "text string"))
    counts = {r["word"]: r["n"] for r in spelling.word_counts(runs, min_count=1).collect()}
    assert counts == {"harbour": 5, "Études": 1, "études": 1}
    assert spelling.spelling_variants(spelling.word_counts(runs)).collect()[0]["root"] == "harbour"


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []


def vector_rows(spark):
    draw = np.random.default_rng(3)
    made = [(i, (draw.normal(size=5) * 2).round(1).tolist()) for i in range(400)]
    made += [(i, [1.0, -1.0, 0.5, 0.0, 2.0]) for i in range(400, 600)]  # one vector with many copies
    odd = [(600, None), (601, [1.0, None]), (602, [float("nan")] * 5), (603, [float("inf")] * 5), (604, [3.0, 1.0]), (605, [])]
    rows = [(i, x, "clash") for i, x in made + odd]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string").repartition(4)


def finite(scale: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(3)
    rows = [(draw.normal(size=5) * 2).round(1).tolist() for _ in range(400)] + [[1.0, -1.0, 0.5, 0.0, 2.0]] * 200
    rows += [[3.0, 1.0, 0, 0, 0], [0.0] * 5]
    return np.array([*range(600), 604, 605]), np.floor(scale * np.array(rows, np.float32).astype(float)).astype(np.int64)


def test_top_matches_equal_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 150)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 50)
    found = vectors.finite_vectors(vector_rows(spark), 256)
    repeated = found.unionByName(found.where("vec_id < 9")).unionByName(found.limit(1).withColumn("vec_id", F.lit(None).cast("bigint")))
    got = {tuple(r) for r in top_k.top_matches(repeated, found.where("vec_id % 5 = 0")).collect()}
    ids, x = finite(256)
    want = set()
    for at in np.flatnonzero(ids % 5 == 0):
        scores = x @ x[at]
        others = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        want |= {(int(ids[at]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(others, 1)}
    assert got == want


def test_bounds_enclose_every_score():
    draw = np.random.default_rng(5)
    rows, queries = draw.integers(-9, 9, (80, 6)), draw.integers(-9, 9, (20, 6)).astype(float)
    exact = queries @ rows.T
    for share in (0.1, 0.5, 0.9, 1.0):
        lower, upper = top_k.SortedLists(rows).bounds(queries, share)
        assert (lower <= exact).all() and (exact <= upper).all()
    assert (lower == upper).all()


def test_fewer_vectors_than_matches(spark):
    two = spark.createDataFrame([(1, [2]), (2, [3])], "vec_id bigint, x array<bigint>")
    assert {tuple(r) for r in top_k.top_matches(two, two).collect()} == {(1, 1, 2, 6), (2, 1, 1, 6)}
    assert top_k.top_matches(two.limit(0), two.limit(0)).collect() == []


def test_rank_one_updates_keep_an_exact_spectrum():
    draw = np.random.default_rng(7)
    values, basis, total = np.zeros(12), np.eye(12), np.zeros((12, 12))
    steps = [draw.normal(size=12) for _ in range(60)] + [np.zeros(12), np.eye(12)[3], np.eye(12)[3], np.ones(12), np.full(12, 1e-9)]
    for vector in steps:
        values, basis = whitening.add_vector(values, basis, vector)
        total += np.outer(vector, vector)
        assert np.abs(basis * values @ basis.T - total).max() <= 1e-12 * max(np.trace(total), 1)
        assert np.abs(basis.T @ basis - np.eye(12)).max() < 1e-12


def test_whitening_matches_the_covariance_of_all_rows(spark):
    _, x = finite(64)
    x = x + 1_000_000
    padded = vectors.finite_vectors(vector_rows(spark), 64).withColumn("x", F.expr("transform(sequence(0, 4), i -> coalesce(try_element_at(x, i + 1), 0) + 1000000)"))
    got = whitening.whitened_vectors(padded.repartition(40), components=4).toPandas()
    n, sums = len(x), x.sum(axis=0)
    off = n * x - sums
    variance, axes = np.linalg.eigh((off / n).T @ (off / n) / n)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (off / n) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert table == pytest.approx(want * np.sign((table * want).sum(axis=0)), abs=1e-9)
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == (off * off).sum(axis=1).tolist()
    assert sorted(got.explained.unique())[::-1] == pytest.approx(variance[::-1][:4] / variance.sum())
    assert set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    alike = spark.createDataFrame([(1, [4, 5]), (2, [4, 5]), (None, [4, 5])], "vec_id bigint, x array<bigint>")
    rows = whitening.whitened_vectors(alike).collect()
    assert len(rows) == 6 and all(r["whitened"] is None and r["deviation"] == 0 for r in rows)
    assert whitening.whitened_vectors(alike.limit(0)).collect() == []
