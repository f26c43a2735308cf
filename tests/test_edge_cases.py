"""Hand-worked relation and workload covering the edge cases of parsing, popularity and scoring.

The rows and query lines are made up for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import math

import pytest

from rowvalue.operators import distance as D
from rowvalue.operators import selection as S
from rowvalue.operators import workload as W

COLS = ["row_id", "col_1", "col_2"]
FEATS = ["col_1", "col_2"]
ROWS = [(0, 0.0, 0.0), (1, 3.0, 4.0), (2, 3.0, 4.0), (3, 3.0, 0.0), (4, 0.0, 4.0)]
LINES = [
    (0, "col_1=3"),
    (1, "col_1=3;col_2=4"),
    (2, "col_1=3"),
    (3, "col_2=0"),
    (3, "col_1=3"),
    (4, "col_1=0;col_1=3"),
    (5, " col_2 = 4.0 ;;junk;col_2=4"),
    (6, None),
    (7, "col_1=99"),
]


@pytest.fixture(scope="module")
def rel(spark):
    return spark.createDataFrame(ROWS, "row_id long, col_1 double, col_2 double")


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LINES, "q_id long, conds string")


def _pop(rel, log):
    return {r["row_id"]: r["pop"] for r in W.popularity(rel, log, columns=COLS).collect()}


def test_popularity(rel, log):
    assert _pop(rel, log) == {0: 2, 1: 6, 2: 6, 3: 4, 4: 2}


def test_popularity_ignores_line_order_and_exact_repeats(spark, rel):
    shuffled = list(reversed(LINES)) + LINES[:3]
    log = spark.createDataFrame(shuffled, "q_id long, conds string")
    assert _pop(rel, log) == {0: 2, 1: 6, 2: 6, 3: 4, 4: 2}


def test_empty_workload_gives_zero(spark, rel):
    log = spark.createDataFrame([], "q_id long, conds string")
    assert set(_pop(rel, log).values()) == {0}


def test_many_alternatives_fall_back_to_exact_counting(spark, rel):
    # one id with more alternatives than the inclusion-exclusion limit
    lines = [(9, f"col_1={v}") for v in range(8)] + [(9, "col_2=4")]
    log = spark.createDataFrame(lines, "q_id long, conds string")
    assert _pop(rel, log) == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1}


def test_hits_count_matches_popularity(rel, log):
    pairs = W.hits(rel, log, columns=COLS).groupBy("row_id").count().collect()
    assert {r["row_id"]: r["count"] for r in pairs} == {0: 2, 1: 6, 2: 6, 3: 4, 4: 2}


def test_bad_lines_and_reasons(spark, rel):
    # invalid lines made up for the test
    log = spark.createDataFrame(
        [(1, "col_9=1", None), (2, "col_1=abc;colour=2", None), (3, "col_1>=5", None), (4, "col_2= ", None)],
        "q_id long, conds string, issued_at timestamp",
    )
    bad = {r["q_id"]: (r["reason"], r["token"]) for r in W.bad_lines(log, COLS).collect()}
    assert bad == {
        1: ("unknown_column", "col_9=1"),
        2: ("bad_value", "col_1=abc"),
        3: ("unknown_column", "col_1>=5"),
        4: ("bad_value", "col_2="),
    }


def test_euclidean_and_cosine_dissimilarity(rel):
    e = {r["row_id"]: r["dissim"] for r in D.euclidean_dissimilarity(rel, cols=FEATS, block_rows=2).collect()}
    assert e == pytest.approx({0: 4.25, 1: 4.0, 2: 4.0, 3: 4.0, 4: 3.75})
    c = {r["row_id"]: r["dissim"] for r in D.cosine_dissimilarity(rel, cols=FEATS).collect()}
    assert {k: round(v, 2) for k, v in c.items()} == {0: 1.0, 1: 0.32, 2: 0.32, 3: 0.56, 4: 0.48}


def test_bounds_hold(rel):
    e = {r["row_id"]: r["dissim"] for r in D.euclidean_dissimilarity(rel, cols=FEATS).collect()}
    for fn in (D.mean_bounds, D.grid_bounds):
        for r in fn(rel, cols=FEATS).collect():
            assert r["lower"] - 1e-9 <= e[r["row_id"]] <= r["upper"] + 1e-9


def test_top_selections(rel, log):
    scored = W.scored(rel, log, columns=COLS)
    assert [r["row_id"] for r in S.top_by_pop(scored, 4).collect()] == [1, 2, 3, 0]
    ranked = D.importance_top(scored, 3, cols=FEATS)
    top = S.top_by_score(ranked, 3, "importance").collect()
    assert [r["row_id"] for r in top] == [1, 2, 3]
    assert [r["importance"] for r in top] == pytest.approx([24.0, 24.0, 16.0])
    assert S.top_by_pop(scored, 50).count() == 5


def test_null_feature_is_unscored(spark, log):
    rel = spark.createDataFrame(ROWS + [(5, None, 4.0)], "row_id long, col_1 double, col_2 double")
    scored = W.scored(rel, log, columns=COLS)
    ranked = {r["row_id"]: r["importance"] for r in D.importance_top(scored, 10, cols=FEATS).collect()}
    assert ranked[5] is None
    assert _pop(rel, log)[5] == 2  # q5 through col_2, and the empty query q6


def test_group_diversity_blocks_agree(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    pts = rng.integers(0, 5, size=(300, 2)).astype(float)
    df = spark.createDataFrame([(i % 3, i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "g int, row_id long, col_1 double, col_2 double")
    got = {r["g"]: r["diversity"] for r in D.group_euclidean_diversity(df, "g", FEATS, block_rows=17).collect()}
    for g in range(3):
        x = pts[np.arange(300) % 3 == g]
        d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
        assert got[g] == pytest.approx(d[np.triu_indices(len(x), 1)].mean())


def test_greedy_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    x = rng.integers(0, 10, size=(200, 2)).astype(float)
    pop = rng.integers(0, 20, size=200)
    df = spark.createDataFrame(
        [(i, float(a), float(b), int(p)) for i, ((a, b), p) in enumerate(zip(x, pop))],
        "row_id long, col_1 double, col_2 double, pop long",
    )
    picks = [p[0] for p in S.greedy_selection(df, 40, FEATS, open_cells=2)]
    order = sorted(range(200), key=lambda i: (-pop[i], i))
    chosen, alive, total = [order[0]], set(range(200)) - {order[0]}, x[order[0]].copy()
    while len(chosen) < 40:
        c = total / len(chosen)
        best = max(alive, key=lambda i: (round(pop[i] * math.dist(x[i], c), 6), -i))
        chosen.append(best)
        alive.remove(best)
        total += x[best]
    assert picks == chosen
