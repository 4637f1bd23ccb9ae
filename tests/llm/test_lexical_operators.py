"""Lexical search, contamination and whitening against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlytics.llm.contamination import find_benchmark
from streamlytics.llm.lexical_search import rank_documents
from streamlytics.llm.spectrum import characteristic_polynomial, leading_components
from streamlytics.llm.topk_index import whole_numbers
from streamlytics.llm.whitening import whiten

# Columns of other operators' names must not get in the way.
DOCS = "doc_id long, text string, score double, n long, row long, items string"
ITEMS = "item_id long, text string, rank int, doc_id long"
RNG = random.Random(7)
VOCABULARY = "alpha beta gamma delta Épsilon zeta 42 日本 naïve the the the".split()
PROSE = [" ".join(RNG.choices(VOCABULARY, k=RNG.choice([3, 12, 40]))) for _ in range(40)]
TEXTS = [None, "", " .,;", "THE", "the_the-The", "word" * 2000, *PROSE, *PROSE[:5] * 3,
         "odd " * 30 + PROSE[3] + "! " + PROSE[3].upper()]
QUERIES = [PROSE[1], PROSE[3], "the alpha", "The the THE the", None, "", "...", "absent words",
           "word" * 2000, " ".join(PROSE[5:8])]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, 1, 2, "x") for i, t in enumerate(texts)], DOCS)


def items_of(spark, texts):
    return spark.createDataFrame([(100 + i, t, 0, i) for i, t in enumerate(texts)], ITEMS)


def plain_words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), w) for w in found]


def plain_ranking(texts, queries, k):
    docs = {i: Counter(plain_words(t)) for i, t in enumerate(texts) if plain_words(t)}
    n_docs, n_words = len(docs), sum(sum(d.values()) for d in docs.values())
    df = Counter(w for d in docs.values() for w in d)
    rows = []
    for item, query in enumerate(queries):
        scores = []
        for i, tf in docs.items():
            m = 25 + 75 * sum(tf.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * tf[w] // (1000 * tf[w] + 8 * m)) for w in plain_words(query) if tf[w])
            if score > 0:
                scores.append((-score, i))
        rows += [(100 + item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("item_bytes", [10**6, 4000])  # one block of items, and many
def test_ranking_equals_brute_force(spark, item_bytes):
    docs, items = docs_of(spark, TEXTS), items_of(spark, QUERIES)
    twice = items.unionAll(items.limit(3))
    got = sorted(map(tuple, rank_documents(docs, twice, 4, item_bytes).collect()))
    assert got == plain_ranking(TEXTS, QUERIES, 4)


def test_ranking_of_nothing(spark):
    docs, items = docs_of(spark, TEXTS), items_of(spark, QUERIES)
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def plain_contamination(text, queries, length):
    held, hit, found = plain_words(text), set(), set()
    for item, query in enumerate(queries):
        wanted = plain_words(query)
        size = min(length, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(held) - size + 1):
            if tuple(held[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(100 + item))
    return len(held), len(hit), sorted(found), bool(hit)


@pytest.mark.parametrize("item_bytes", [10**6, 4000])
def test_contamination_equals_brute_force(spark, item_bytes):
    docs, items = docs_of(spark, TEXTS), items_of(spark, QUERIES)
    got = {row.doc_id: tuple(row)[1:] for row in find_benchmark(docs, items, 5, item_bytes).collect()}
    assert got == {i: plain_contamination(t, QUERIES, 5) for i, t in enumerate(TEXTS)}
    assert {g[-1] for g in got.values()} == {True, False}


def test_contamination_keeps_repeated_rows_and_empty_tables(spark):
    docs, items = docs_of(spark, TEXTS), items_of(spark, QUERIES)
    assert find_benchmark(docs.unionAll(docs), items, 5, 4000).count() == 2 * len(TEXTS)
    assert find_benchmark(docs.limit(0), items).collect() == []
    assert not any(row.contaminated for row in find_benchmark(docs, items.limit(0)).collect())


def test_characteristic_polynomial_is_exact(spark):
    roots = [10**12, 7, 7, 3, 0]
    expected = [1]
    for root in roots:
        expected = [a - root * b for a, b in zip([0, *expected], [*expected, 0], strict=True)]
    # A change of basis by whole numbers keeps the polynomial and fills the matrix.
    matrix = np.diag(roots).astype(object)
    for i, j in [(0, 1), (2, 4), (3, 0), (1, 2), (4, 3)]:
        matrix[i] += matrix[j]
        matrix[:, j] -= matrix[:, i]
    assert characteristic_polynomial(spark, matrix) == expected


def test_equal_eigenvalues_get_orthogonal_components(spark):
    found = leading_components(spark, np.diag([5, 5, 3, 3, 3, 0, 1]).astype(object), 7)
    assert [round(20 * share) for share, _ in found] == [5, 5, 3, 3, 3, 1]
    units = np.array([unit for _, unit in found])
    assert np.abs(units @ units.T - np.eye(6)).max() < 1e-14


def test_whitening_equals_dense_eigenvectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6))).tolist()
    odd = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6]
    rows = [(i, v, "x") for i, v in enumerate(vectors + [vectors[0]] * 200 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    got = whiten(table, whole_numbers(F.col("embedding"), 256), 3).collect()
    assert len(got) == 500 * 3

    x = np.floor(256 * np.array(vectors)).astype(int)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    by_row = {(row.vec_id, row.component): row for row in got}
    for component in (1, 2, 3):
        expected = centred @ axes[:, -component] / math.sqrt(values[-component])
        column = np.array([by_row[i, component].whitened for i in range(300)])
        assert min(np.abs(column - expected).max(), np.abs(column + expected).max()) < 1e-9
        assert by_row[0, component].explained == pytest.approx(values[-component] / values.sum())
    assert by_row[7, 1].deviation == int(((300 * x[7] - x.sum(axis=0)) ** 2).sum())
    assert (got[0].n, got[0].identity_error < 1e-9) == (300, True)


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [2, 3]), (2, [2, 3]), (None, None)], "vec_id long, v array<long>")
    assert whiten(table, F.col("v")).collect() == []
    assert whiten(table.limit(0), F.col("v")).collect() == []
    wide = spark.createDataFrame([(1, [2**31, 1]), (2, [-2**31]), (2, [-2**31])], "vec_id long, v array<long>")
    rows = whiten(wide, F.col("v")).collect()
    assert [(row.vec_id, row.component, row.n, row.deviation) for row in rows] == [
        (1, 1, 2, None), (2, 1, 2, None), (2, 1, 2, None)]
    assert sorted(abs(row.whitened) for row in rows) == pytest.approx([1, 1, 1])
