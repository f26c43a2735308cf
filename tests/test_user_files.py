"""Selections on CSV files with made-up columns, against plain Python."""

from __future__ import annotations

import csv
import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rowvalue.plans import user_files
from rowvalue.session import output_path
from rowvalue.sources.files import number_of

# Made-up cells: numbers in several spellings, and text that is none.
CELLS = [" 7 ", "07", "7.0", "7e0", "7,5", "7d", "NaN", "", 'about "7"', "3", "3.", "-.5", "1e999", "\t4"]
NUMBERS = [7, 7, 7, 7, None, None, None, None, None, 3, 3, -0.5, None, 4]
LINES = [(1, "height=7"), (2, "Height = 7.0;width=3"), (3, "width=3"), (3, "height=4"), (4, "row_id=1"), (5, "depth=1"), (6, ""), (7, "width=abc")]


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def popularity(row):
    hits = {1: row[0] == 7, 2: row[0] == 7 and row[1] == 3, 3: row[1] == 3 or row[0] == 4, 6: True}
    return sum(hits.values())


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("user")


@pytest.fixture(scope="module")
def workload(folder):
    return write(folder / "log.csv", ["q_id", "conds"], LINES)


def test_numbers_in_cells(spark):
    cells = spark.createDataFrame([(i, c) for i, c in enumerate(CELLS)], "i int, c string")
    assert [r.v for r in cells.select("i", number_of(F.col("c")).alias("v")).orderBy("i").collect()] == NUMBERS


def test_files_without_ids(spark, folder, workload):
    cells = [(c, w) for c in CELLS for w in ("3", "x")] * 2
    relation = write(folder / "bare.csv", ["height", "width"], cells)
    found = user_files.select_from_csv(spark, relation, workload, 20).collect()
    rows = [(NUMBERS[CELLS.index(c)], 3 if w == "3" else None) for c, w in cells]
    order = sorted(rows, key=lambda r: (-popularity(r), *((v is not None, v or 0) for v in r)))
    assert [(r.height, r.width, r.pop) for r in found] == [(*r, popularity(r)) for r in order[:20]]
    assert len({r.row_id for r in found}) == 20
    bad = spark.read.parquet(output_path(spark, "select_from_csv/quarantine")).collect()
    assert {(r.q_id, r.reason) for r in bad} == {(4, "unknown_column"), (5, "unknown_column"), (7, "bad_value")}


def test_ids_of_the_file_are_kept(spark, folder, workload):
    relation = write(folder / "with-ids.csv", ["width", "row_id", "height"], [("3", 2**60 + 1, "7"), ("3", 2**60 + 1, "7"), ("1", 1, "7"), ("9", 5, "")])
    found = user_files.select_from_csv(spark, relation, workload).collect()
    assert [(r.row_id, r.width, r.height, r.pop) for r in found] == [(2**60 + 1, 3, 7, 4), (1, 1, 7, 3), (5, 9, None, 1)]


def test_both_methods_compared(spark, folder, workload):
    cells = [(i * 7 % 11, i % 5, i % 3) for i in range(60)] + [("", 3, 1)] * 3
    relation = write(folder / "three.csv", ["height", "width", "weight"], cells)
    found = {r.method: r for r in user_files.evaluate_from_csv(spark, relation, workload, 12).collect()}
    rows = [tuple(None if v == "" else v for v in r) for r in cells]
    whole = [r for r in rows if None not in r]

    def importance(row):
        if None in row:
            return None
        distances = [d for d in (math.dist(row, other) for other in whole) if d > 0]
        return round(popularity(row) * sum(distances) / len(distances), 6)

    def features(i):
        return [(v is not None, v or 0) for v in rows[i]]

    places = range(len(rows))
    kept = {
        "popularity": sorted(places, key=lambda i: (-popularity(rows[i]), features(i), i))[:12],
        "importance": sorted(places, key=lambda i: (importance(rows[i]) is None, -(importance(rows[i]) or 0), features(i), i))[:12],
    }
    for method, chosen in kept.items():
        pairs = [math.dist(rows[a], rows[b]) for a, b in combinations(chosen, 2) if None not in rows[a] + rows[b]]
        mean, diversity = sum(popularity(rows[i]) for i in chosen) / 12, sum(pairs) / max(1, len(pairs))
        shared = len(set(chosen) & set(kept["popularity"]))
        row = found[method]
        assert (row.rows, row.imp_mean, row.diversity) == (12, pytest.approx(mean), pytest.approx(diversity))
        assert (row.imp_Rprime, row.jaccard) == (pytest.approx(mean * diversity), pytest.approx(shared / (24 - shared)))
