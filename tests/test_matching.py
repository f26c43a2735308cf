"""Popularity by blocks of rows and texts, against brute force."""

from __future__ import annotations

from itertools import combinations

from rowvalue.operators import matching
from rowvalue.operators import workload as W
from rowvalue.operators.reports import popularity_by_client
from rowvalue.sources.tables import FEATURES


def test_rows_are_scored_by_blocks_and_never_copied_for_each_set_of_columns(spark, monkeypatch):
    monkeypatch.setattr(matching, "ROWS", 16)
    monkeypatch.setattr(matching, "TEXTS", 8)
    monkeypatch.delattr(W, "row_fingerprints")
    rows = [(2**53 + i, *(None if (i + k) % 11 == 0 else float(i * (k + 3) % 4 - 1) for k in range(6))) for i in range(60)]
    sets = [c for n in (1, 2, 6) for c in combinations(range(6), n)]
    asked = [(q, {FEATURES[k]: float(rows[q][1 + k] or 0) for k in c}) for q, c in enumerate(sets)] + [(100, {"row_id": 2**53 + 7, "col_2": rows[7][2]})]
    lines = [(q, ";".join(f"{n}={v}" for n, v in clauses.items())) for q, clauses in asked]
    expected = {}
    for row in rows:
        values = dict(zip(W.QUERYABLE, row))
        expected[row[0]] = sum(all(values[n] == v for n, v in clauses.items()) for _, clauses in asked)
    relation = spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} double" for c in FEATURES))
    log = spark.createDataFrame(lines, "q_id long, conds string")
    found = W.popularity(relation, log).collect()
    assert {r.row_id: r.pop for r in found} == expected
    assert len(found) == len(rows) and max(expected.values()) > 3
    counts = {r.q_id: r.matched for r in W.query_match_counts(relation, W.valid_lines(log)).collect()}
    assert counts == {q: sum(all(dict(zip(W.QUERYABLE, row))[n] == v for n, v in clauses.items()) for row in rows) for q, clauses in asked}


def test_rows_are_scored_for_each_client_by_blocks_too(spark, monkeypatch):
    monkeypatch.setattr(matching, "ROWS", 16)
    monkeypatch.setattr(matching, "TEXTS", 8)
    monkeypatch.setattr(matching, "SUMS", 12)
    monkeypatch.delattr(W, "row_fingerprints")
    rows = [(i, *(None if (i + k) % 11 == 0 else float(i * (k + 3) % 4 - 1) for k in range(6))) for i in range(40)]
    sets = [c for n in (0, 1, 2) for c in combinations(range(6), n)]
    # Each id is asked in two ways by one client or by two, and one client has no name.
    asked = [
        (q // 2, {FEATURES[k]: float(rows[q][1 + k] or 0) for k in c}, ["a", "b", "", None][(q // 2 + q % 2 * (q % 3)) % 4])
        for q, c in enumerate(sets * 2) if q < len(rows)
    ]
    found_by = {}
    for row in rows:
        values = dict(zip(W.QUERYABLE, row))
        for q, clauses, client in asked:
            if all(values[n] == v for n, v in clauses.items()):
                found_by.setdefault((row[0], client), set()).add(q)
    relation = spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} double" for c in FEATURES))
    lines = [(q, ";".join(f"{n}={v}" for n, v in clauses.items()), client) for q, clauses, client in asked]
    log = spark.createDataFrame(lines, "q_id long, conds string, source string")
    found = popularity_by_client(relation, log).collect()
    assert {(r.row_id, r.client): r["pop"] for r in found} == {pair: len(ids) for pair, ids in found_by.items()}
    assert len(found) == len(found_by) and len({client for _, client in found_by}) == 4
