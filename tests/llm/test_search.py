"""Searches and whitening against brute force over small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tempest.llm import lexical_search, vector_search, whitening

NAN, INF = float("nan"), float("inf")


def ranked_by_hand(docs, queries, k):
    split = {i: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for i, t in docs}
    split = {i: Counter(found) for i, found in split.items() if found}
    n, every = len(split), sum(sum(c.values()) for c in split.values())
    df = Counter(t for c in split.values() for t in c)
    out = []
    for item, text in queries:
        asked = set(re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
        scores = []
        for doc, c in split.items():
            m = 100 - 90 + 90 * sum(c.values()) * n // every
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in asked if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("bucket,block", [(4096, 250_000), (7, 40)])
def test_lexical_search_equals_all_scores(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    rng = random.Random(4)
    words = [f"W{i}" for i in range(60)] + ["É", "é", "über", "x_y", "中文", " "]

    def text(most):
        return rng.choice([" ", ", "]).join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(rng.randrange(most)))

    docs = [(i, text(80)) for i in range(300)] + [(900, None), (901, ""), (902, " .!"), (903, "w1 " * 5000)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]
    queries = [(i, text(12)) for i in range(25)] + [(50, None), (51, ""), (52, "nowhere"), (53, docs[5][1])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    found = lexical_search.best_documents(frame, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == ranked_by_hand(docs, queries, 10)


def test_lexical_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items.limit(0)).collect() == []
    assert lexical_search.best_documents(docs.limit(0), items).collect() == []


@pytest.mark.parametrize("factor", [1, 1000, 2 ** 24])
def test_vector_search_equals_all_products(spark, monkeypatch, factor):
    """The factors lead to products in single, double and whole numbers."""
    monkeypatch.setattr(vector_search, "TILE", (8, 16))
    monkeypatch.setattr(vector_search, "LEAST_STRIPE", 50)
    rng = random.Random(2)
    vectors = [(i, [float(factor * rng.randrange(-3, 4)) / 8 for _ in range(5)]) for i in range(200)]
    vectors += [(i, [factor * 0.25] * 5) for i in range(200, 300)]  # many equal ones
    odd = [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0, 1.0]), (403, [NAN] * 5), (404, [INF] * 5), (None, [1.0] * 5), (405, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd + vectors[:40], "id long, vector array<double>").repartition(3)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    want = []
    for q in range(0, 300, 7):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:6], 1)]
    found = vector_search.most_similar(frame.where("id % 7 = 0 AND id < 300"), frame, k=6).collect()
    assert sorted(map(tuple, found)) == want


def test_vector_search_with_few_or_no_rows(spark, monkeypatch):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5])], "id long, vector array<float>")
    assert sorted(map(tuple, vector_search.most_similar(frame, frame).collect())) == [(1, 1, 2, 2048), (2, 1, 1, 2048)]
    assert vector_search.most_similar(frame, frame.limit(0)).collect() == []
    assert vector_search.most_similar(frame.limit(0), frame).collect() == []


def test_lists_of_many_stripes_are_merged(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "STRIPE_VALUES", 10)
    monkeypatch.setattr(vector_search, "FAN_IN", 4)
    frame = spark.createDataFrame([(i, [i / 64]) for i in range(200)], "id long, vector array<double>")
    found = vector_search.most_similar(frame.where("id < 3"), frame, k=3).collect()
    assert sorted(map(tuple, found)) == [(0, r, r, 0) for r in (1, 2, 3)] + [(q, r, 200 - r, q * (200 - r)) for q in (1, 2) for r in (1, 2, 3)]


@pytest.mark.parametrize("values", [[9, 4, 1, 0.25, 0.1, 0.01], [5, 5 - 1e-8, 5 - 3e-8, 1, 1e-6, 0], [2, 2, 2, 1, 1, 0]])
def test_eigenvectors_are_corrected_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.eigenvectors(matrix)
    assert np.abs(found - values).max() < 1e-14
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-14
    assert np.abs(matrix @ x - x * found).max() < 1e-14


def test_whitening_by_hand(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 100).tolist()
    rows = list(enumerate(vectors + vectors[:50])) + [(900, None), (901, [NAN] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [1.0]), (904, [])]
    found = whitening.whitened(spark.createDataFrame(rows, "id long, vector array<double>").repartition(4)).collect()
    x = np.floor(256 * np.array(vectors)).astype(int)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert sorted((r.id, r.component) for r in found) == [(i, c) for i in range(350) for c in (1, 2, 3, 4)]
    white = np.array([r.whitened for r in sorted(found)]).reshape(350, 4)
    want = centred @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    want *= np.sign((want * white[:300]).sum(axis=0))
    assert np.abs(white - np.r_[want, want[:50]]).max() < 1e-9
    away = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.n == 300 and int(r.deviation) == away[r.id % 300] and r.identity_error < 1e-9 for r in found)
    assert all(math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9) for r in found)


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<float>")
    assert whitening.whitened(frame).collect() == whitening.whitened(frame.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(3)], "id long, vector array<float>")
    assert sorted((r.id, r.component) for r in whitening.whitened(line).collect()) == [(0, 1), (1, 1), (2, 1)]


def test_deviations_beyond_a_long_are_exact():
    assert [int(v) for v in whitening.squared_deviation(np.array([[10 ** 9, 1]]), 10 ** 6, [5, 7])] == [(10 ** 15 - 5) ** 2 + (10 ** 6 - 7) ** 2]
