"""Top-k inner products against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rowvalue.llm import vector_search


def brute_force(rows, query_ids, k):
    valid = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in sorted(set(query_ids) & valid.keys()):
        scores = sorted((-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("block", [7, 4096])
def test_results_equal_comparing_all(spark, block, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", block * 5)
    monkeypatch.setattr(vector_search, "QUERIES", block)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 24).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(20)]  # ties
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 24), (303, [float("inf")] * 24), (304, []), (305, [0.5, 0.5]), (306, [3e9] * 24)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in [*rows, rows[0]]], "vec_id long, embedding array<double>, score int")
    queries = frame.where("vec_id % 10 = 0")
    got = {tuple(r) for r in vector_search.top_products(frame, queries).collect()}
    assert got == brute_force(rows, [i for i, _ in rows if i % 10 == 0], 5)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_products(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.top_products(few.where("false"), few).count() == 0
    assert vector_search.top_products(few, few.where("false")).count() == 0


def test_repeated_rows_take_one_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    frame = spark.createDataFrame(rows + [rows[11]] * 6 + [rows[9]] * 3, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in vector_search.top_products(frame, frame.where("vec_id in (1, 11)")).collect()}
    assert got == brute_force(rows, [1, 11], 5)
