"""Largest inner products against computing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from retail_marts.llm import top_products


def expected(rows, k):
    found = set()
    for query, vector, asks in rows:
        if asks:
            scores = sorted((-int(np.dot(vector, v)), i) for i, v, _ in rows if i != query and len(v) == len(vector))
            found |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(set(scores))[:k])}
    return found


@pytest.mark.parametrize("narrow", [0.0, 0.8])
def test_same_as_all_products(spark, monkeypatch, narrow):
    monkeypatch.setattr(top_products, "SLICE_ROWS", 150)
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 10)
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 16)
    monkeypatch.setattr(top_products, "NARROW", narrow)
    draw = np.random.default_rng(3)
    rows = []
    for i in range(400):  # lengths from short to very long, many ties, some copies
        vector = np.round(draw.normal(size=6) * 2 ** draw.integers(0, 9)).astype(int).tolist()
        rows.append((i, vector if i % 9 else [1, 2, 0, 0, 0, -1], i % 7 == 0))
    rows += [(500, [0] * 6, True), (501, [3, 4], True), (502, [1, 1], False), (500, [0] * 6, True)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, asks boolean")
    found = {tuple(r) for r in top_products.search(table, 5).collect()}
    assert found == expected(rows, 5)


def test_vectors_along_one_axis(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 4)
    draw = np.random.default_rng(5)
    rows = [(i, [100 * (-1) ** i, 0], True) for i in range(2)]
    for i in range(2, 80):  # lengths fall slowly while directions vary around both ends of the axis
        angle, length = draw.normal() * 0.6 + np.pi * (i % 2), 1000 - 2 * i
        rows.append((i, [int(length * np.cos(angle)), int(length * np.sin(angle))], i % 5 == 0))
    table = spark.createDataFrame(rows, "id long, vector array<long>, asks boolean")
    assert {tuple(r) for r in top_products.search(table, 5).collect()} == expected(rows, 5)


def test_repeated_rows_take_one_place(spark):
    rows = [(1, [1, 1], True), *[(2, [9, 9], False)] * 7, (3, [5, 4], False), (3, [4, 5], False)]
    rows += [(i, [1, i % 3], False) for i in range(4, 12)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, asks boolean")
    assert {tuple(r) for r in top_products.search(table, 5).collect()} == expected(rows, 5)


def test_no_queries_and_empty_table(spark):
    schema = "id long, vector array<long>, asks boolean"
    assert top_products.search(spark.createDataFrame([(1, [1], False)], schema), 5).count() == 0
    assert top_products.search(spark.createDataFrame([], schema), 5).count() == 0
