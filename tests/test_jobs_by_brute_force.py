"""Jobs without reference SQL, over a small invented relation and log, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from rowvalue.plans import jobs
from rowvalue.sources.tables import FEATURES, read_query_log

ROWS, QUERIES, UTC = 130, 90, dt.timezone.utc


@pytest.fixture(scope="module")
def made():
    """Features of each row, and log lines; some ids have two lines, which are alternatives."""
    rng = random.Random(3)
    rows = {7 * i: [float(rng.randrange(4)) for _ in FEATURES] for i in range(ROWS)}
    lines = []
    for q in [*range(QUERIES), *range(0, QUERIES, 6)]:
        clauses = {rng.randrange(1, 7): rng.randrange(4) for _ in range(rng.choice([1, 1, 2]))}
        text = ";".join(f"col_{c}={v}" for c, v in sorted(clauses.items()))
        issued = dt.datetime(2026, 2, 1, tzinfo=UTC) + dt.timedelta(hours=12 * len(lines))
        lines.append((q, text, issued, issued + dt.timedelta(seconds=5), "made-up client"))
    return rows, lines


@pytest.fixture(scope="module")
def folder(made, tmp_path_factory):
    rows, lines = made
    path = tmp_path_factory.mktemp("relation")
    pd.DataFrame([(i, *v) for i, v in rows.items()], columns=["row_id", *FEATURES]).to_parquet(path / "tuples.parquet")
    bad = (500, "col_9=1", lines[0][2], lines[0][3], None)
    again = (*lines[1][:3], lines[1][3] + dt.timedelta(days=1), lines[1][4])
    log = pd.DataFrame([*lines, bad, again], columns=["q_id", "conds", "issued_at", "logged_at", "source"])
    log.to_parquet(path / "query_log.parquet", coerce_timestamps="us")
    return str(path)


@pytest.fixture(scope="module")
def pop(made):
    rows, lines = made
    asked = [(q, [(int(c[4]) - 1, float(c[6:])) for c in text.split(";")]) for q, text, *_ in lines]
    return {i: len({q for q, clauses in asked if all(v[k] == x for k, x in clauses)}) for i, v in rows.items()}


def dissimilarity(rows, others):
    """Mean distance from each row to those of ``others`` that differ from it."""
    there = np.array([rows[i] for i in others])
    distances = {i: np.linalg.norm(there - np.array(v), axis=1) for i, v in rows.items()}
    return {i: d[d > 0].mean() for i, d in distances.items()}


def test_estimated_popularity_and_quantiles(spark, folder, pop):
    assert {r.row_id: r.pop_est for r in jobs.approx_popularity(spark, folder).collect()} == pop
    ordered = sorted(pop.values())
    found = {r.q: r.pop for r in jobs.approx_pop_quantiles(spark, folder).collect()}
    assert found == {q: ordered[int(np.ceil(q * ROWS)) - 1] for q in (0.5, 0.9, 0.99, 1.0)}


def test_hot_queries(spark, folder, made):
    ids: dict[str, set[int]] = {}
    for q, text, *_ in made[1]:
        ids.setdefault(text, set()).add(q)
    found = {r.canonical: r.queries_est for r in jobs.approx_hot_queries(spark, folder).collect()}
    assert found == {text: len(q) for text, q in ids.items() if len(q) >= 0.01 * QUERIES}


def test_centroid_selection(spark, folder, made, pop):
    rows = made[0]
    centre = np.mean(list(rows.values()), axis=0)
    score = {i: pop[i] * np.linalg.norm(np.array(v) - centre) for i, v in rows.items()}
    best = sorted(score, key=lambda i: (-round(score[i], 9), i))[:20]
    found = jobs.select_by_centroid(spark, folder, 20).collect()
    assert sorted(round(r.score, 6) for r in found) == sorted(round(score[i], 6) for i in best)
    assert all(r.score == pytest.approx(score[r.row_id]) and r.pop == pop[r.row_id] for r in found)


def test_importance_against_a_sample(spark, folder, made, pop):
    sample = [r.row_id for r in jobs.seeded_sample(spark, folder).collect()]
    far = dissimilarity(made[0], sample)
    found = jobs.approx_importance_sampled_population(spark, folder).collect()
    assert {r.row_id: r.importance_est for r in found} == {i: pytest.approx(pop[i] * far[i]) for i in pop}


def test_popularity_model_learns(spark, folder, pop):
    found = jobs.popularity_model(spark, folder).toPandas()
    assert dict(zip(found["row_id"], found["pop"])) == pop
    assert set(found["split"]) == {"train", "test"}
    test = found[found["split"] == "test"]
    assert ((test["pop"] - test["pop_pred"]) ** 2).mean() < ((test["pop"] - found["pop"].mean()) ** 2).mean()


def test_new_row_ids_are_unique_and_stay(spark, folder, made):
    given = jobs.assign_row_ids(spark, folder)
    rows = given.collect()
    assert len({r.row_id for r in rows}) == ROWS
    assert sorted(list(r[1:]) for r in rows) == sorted(made[0].values())
    assert sorted(given.collect()) == sorted(rows)


def test_ingested_lines_and_quarantine(spark, folder, made):
    found = jobs.ingest_workload(spark, folder).collect()
    text = {(r.q_id, ";".join(f"{c[0]}={float(c[1]):g}" for c in r.clauses)): r.logged_at for r in found}
    assert set(text) == {line[:2] for line in made[1]} and len(found) == len(made[1])
    delays = {(r.logged_at - r.issued_at).total_seconds() for r in found}
    assert delays == {5}
    bad = spark.read.parquet(jobs.output_path(spark, "ingest_workload/quarantine")).collect()
    assert [(r.q_id, r.conds) for r in bad] == [(500, "col_9=1")]


def test_threshold_sweep(spark, small_dir):
    scores = jobs.importance_scores(spark, small_dir).toPandas().set_index("row_id")
    rows = spark.read.parquet(f"{small_dir}/tuples.parquet").dropDuplicates(["row_id"]).toPandas().set_index("row_id")
    scores["importance"] = scores["importance"].round(6)
    found = {(r.method, r.T): r for r in jobs.threshold_sweep(spark, small_dir).collect()}
    for t in (100, 500, 1000):
        kept = {}
        for method, score in (("popularity", "pop"), ("importance", "importance")):
            order = scores.reset_index().sort_values([score, "row_id"], ascending=[False, True], na_position="last")
            kept[method] = order["row_id"][:t]
            vectors = rows.loc[kept[method]].dropna().to_numpy()
            pairs = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2))
            diversity = pairs.sum() / (len(vectors) * (len(vectors) - 1))
            row = found[method, t]
            assert row.rows == len(kept[method]) and row.diversity == pytest.approx(diversity)
            assert row.imp_mean == pytest.approx(scores.loc[kept[method], "pop"].mean())
        both = len(set(kept["popularity"]) & set(kept["importance"]))
        assert found["importance", t].jaccard == pytest.approx(both / (2 * len(kept["popularity"]) - both))
