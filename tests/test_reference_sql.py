"""Every job with a reference statement returns what the statement returns, on the small and the odd tables."""

from __future__ import annotations

import pytest

from rowvalue.plans import jobs
from rowvalue.plans.reference import available, reference_sql
from tests.helpers import assert_same, duck

# Statements whose query is a streaming run are compared by the entry tests instead.
NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    expected = duck(small_dir).execute(reference_sql(name)).df()
    assert_same(got, expected)


# On the odd tables the all-pairs and hit-table statements take minutes in DuckDB;
# those queries are compared on the small tables only.
HEAVY = (
    "dissimilarity_euclidean", "select_by_importance", "importance_scores", "popularity_trend", "popularity_by_client",
    "recent_popularity_window", "query_selectivity", "workload_hits", "workload_coverage",
    "stale_selection_scores", "unmatched_queries",
)
ODD = [n for n in NAMES if not n.startswith(HEAVY)]


@pytest.mark.parametrize("name", ODD)
def test_odd(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).toPandas()
    expected = duck(odd_dir).execute(reference_sql(name)).df()
    assert_same(got, expected)
