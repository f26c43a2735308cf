"""Greedy selection with ties, exact row ids, plain spelling, ids with many alternatives; all against brute force."""

from __future__ import annotations

import math

import pytest

from rowvalue.operators import selection as S
from rowvalue.operators import workload as W
from rowvalue.sources.tables import FEATURES


def relation(spark, rows):
    """Rows ``(row_id, first feature, second feature)``; the other features are 0."""
    wide = [(i, float(a), float(b), 0.0, 0.0, 0.0, 0.0) for i, a, b in rows]
    return spark.createDataFrame(wide, "row_id long, " + ", ".join(f"{c} double" for c in FEATURES))


def log(spark, lines):
    return spark.createDataFrame(lines, "q_id long, conds string")


def greedy(rows, t):
    left, picks = dict((i, (p, v)) for i, p, v in rows), []
    while left and len(picks) < t:
        n = len(picks)
        centre = [sum(v[k] for _, v in picks) / n for k in range(2)] if n else None
        gain = {i: p * math.dist(v, centre) if n else p for i, (p, v) in left.items()}
        best = min(left, key=lambda i: (-round(gain[i], 6), i))
        picks.append((best, left.pop(best)[1]))
    return [i for i, _ in picks]


@pytest.mark.parametrize(
    "rows",
    [
        [(i, 3, (1.0, 2.0)) for i in range(20)],
        [(i, 0, (float(i), 2.0)) for i in range(40)],
        [(i, i % 3, (float(i % 5), float(i % 2))) for i in range(30)],
    ],
    ids=["identical", "never asked for", "mixed"],
)
def test_greedy_ends_and_is_exact_with_many_ties(spark, rows):
    frame = spark.createDataFrame([(i, p, *v) for i, p, v in rows], "row_id long, pop long, x double, y double")
    t = 12 if rows[0][1] else 100
    picks = S.greedy_selection(frame, t, ["x", "y"], open_cells=1)
    assert [p[0] for p in picks] == greedy(rows, t)
    assert [p[1] for p in picks] == list(range(1, len(picks) + 1))


def test_greedy_takes_few_passes_past_a_far_row(spark, monkeypatch):
    rows = [(i, i * 7919 % 23, (float(i * 31 % 97), float(i * 17 % 89))) for i in range(3000)] + [(5000, 24, (99999.0, 5.0))]
    passes, fetch = [], S.CellIndex.fetch
    monkeypatch.setattr(S.CellIndex, "fetch", lambda index, chosen: (passes.append(len(chosen)), fetch(index, chosen)))
    frame = spark.createDataFrame([(i, p, *v) for i, p, v in rows], "row_id long, pop long, x double, y double")
    assert [p[0] for p in S.greedy_selection(frame, 60, ["x", "y"])] == greedy(rows, 60)
    assert len(passes) < 20


def test_neighbouring_large_ids_are_told_apart(spark):
    big = 2**53
    rows = relation(spark, [(big + k, 1, 1) for k in range(4)])
    asked = log(spark, [(1, f"row_id={big + 1}"), (2, f"row_id={big + 1}.0;col_1=1"), (3, f"row_id={big}.5")])
    assert {r.row_id - big: r.pop for r in W.popularity(rows, asked).collect()} == {0: 0, 1: 2, 2: 0, 3: 0}
    assert [r.row_id for r in W.answer(rows, f"row_id={big + 3}").collect()] == [big + 3]
    assert W.answer(rows, "row_id=7.5").count() == 0


def test_canonical_text_is_plain(spark):
    lines = log(spark, [(1, "col_1=0.0005"), (2, "col_1=12345678.50"), (3, f"row_id={2**53 + 1}"), (4, "COL_2=07.0; col_1=-.25")])
    texts = {r.q_id: r.canonical for r in W.valid_lines(lines).collect()}
    assert texts == {1: "col_1=0.0005", 2: "col_1=12345678.5", 3: f"row_id={2**53 + 1}", 4: "col_1=-0.25;col_2=7"}


def test_ids_with_many_alternatives_and_without_clauses(spark):
    rows = relation(spark, [(i, i % 9, i % 2) for i in range(18)])
    many = [(1, f"col_1={v}") for v in range(7)] + [(1, "col_2=1")]
    lines = [*many, (2, "col_1=3"), (2, "col_2=0"), (3, ""), (4, "col_1=1;col_1=2"), (5, None), (3, "col_1=1")]
    expected = {i: int(i % 9 < 7 or i % 2 == 1) + int(i % 9 == 3 or i % 2 == 0) + 2 for i in range(18)}
    assert {r.row_id: r.pop for r in W.popularity(rows, log(spark, lines)).collect()} == expected
    hits = W.hits(rows, log(spark, lines)).groupBy("row_id").count().collect()
    assert {r.row_id: r["count"] for r in hits} == expected
    counts = {r.q_id: r.matched for r in W.query_match_counts(rows, W.valid_lines(log(spark, lines))).collect()}
    assert [counts[q] for q in (1, 2, 3, 5)] == [sum(i % 9 < 7 or i % 2 == 1 for i in range(18)), sum(i % 9 == 3 or i % 2 == 0 for i in range(18)), 18, 18]
