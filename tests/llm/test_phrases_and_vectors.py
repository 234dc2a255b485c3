"""Collocations, vector search and whitening against brute force, on small rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from erawise.llm import collocations, vector_search, whitening

NAN, INF = float("nan"), float("inf")


def _expected_collocations(rows, min_count, top):
    counts, totals, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= min_count and len(p) > 1}
        inside = {q[i:i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if a >= count[q[i:i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * count[p] * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["a", "A", "b", "cc", "é", " x", "D1"]) + rng.choice([" ", " ", "\t", "  ", ". ", "\n"])
                             for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), text(rng.randrange(60))) for _ in range(40)]
    return [*rows, rows[0], ("en", None), ("fr", ""), ("en", "..!?\n"), (None, "a b " * 3000)]


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_brute_force(spark, phrase_rows, top, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 300)
    docs = spark.createDataFrame([(*r, "x", 1) for r in phrase_rows], "lang string, text string, phrase string, n int").repartition(3)
    found = collocations.collocations(docs, min_count=4, top=top).collect()
    assert sorted(map(tuple, found)) == _expected_collocations(phrase_rows, 4, top)


def test_collocations_of_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(120)]
    rows += [(200 + i, rows[5][1]) for i in range(9)] + [(300, [0.0] * 6), (310, [-1.0, 0.001])]
    return [*rows, rows[7], (401, None), (410, [NAN] * 6), (402, [INF] * 6), (403, [1.0, None, 1.0, 1.0, 1.0, 1.0])]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2.0) for r in rows], "vec_id long, embedding array<double>, id int, score double")


def _whole(rows):
    usable = {i: v for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    return {i: [int(np.floor(256 * c)) for c in v] + [0] * (6 - len(v)) for i, v in usable.items()}


@pytest.mark.parametrize("scale", [1, 1e6])
def test_search_finds_the_largest_inner_products(spark, vectors, scale, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    rows = [(i, v and [c and c * scale for c in v]) for i, v in vectors]
    whole, expected = _whole(rows), []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    found = vector_search.search(_frame(spark, [*rows, (None, [1.0] * 6)]), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(10, [1.0, 2.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_without_other_rows_or_queries(spark, rows):
    assert vector_search.search(_frame(spark, rows), F.col("id") % 10 == 0).count() == 0


def test_whitening_matches_numpy(spark, vectors):
    found = whitening.whitened_components(_frame(spark, [*vectors, (None, [1.0] * 6)]), components=3).collect()
    whole = _whole([*vectors, (None, [1.0] * 6)])
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 3 * (len(whole) + 1)  # one row is there twice
    for component in (1, 2, 3):
        rows = [r for r in found if r.component == component]
        expected = [(np.array(whole[r.id]) - sums / n) @ directions[:, -component] / np.sqrt(variances[-component]) for r in rows]
        got = np.array([r.whitened for r in rows])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert rows[0].explained == pytest.approx(variances[-component] / variances.sum())
        assert all(r.deviation == sum((n * x - int(s)) ** 2 for x, s in zip(whole[r.id], sums)) for r in rows)
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, []), (2, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_whitening_without_variance_is_empty(spark, rows):
    assert whitening.whitened_components(_frame(spark, rows)).count() == 0
    assert whitening.whiten(_frame(spark, rows))[0].count() == sum(v is not None for _, v in rows)
