"""The popularity stream, stopped and resumed, and the reasons of a selection, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pandas as pd

from rowvalue.operators import reports as R
from rowvalue.sources.tables import FEATURES, ID

MONDAY = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
TEXTS = ["col_1=1", "col_2=2;col_1=0", "", "col_3=1", "COL_3=1.0", "col_9=1", "col_1=0", "col_2=1", "col_2=0", "col_4=2", "col_4=1", "col_5=1"]


def made_up_log(rng, n):
    """Lines over four weeks in the order of their logging; ids come back later in other texts, one of them in many."""
    lines = [(rng.randrange(n // 2), rng.choice(TEXTS)) for _ in range(n)] + [(7, t) for t in TEXTS if t] + [(3, "col_1=1")] * 2
    rng.shuffle(lines)
    return [(q, t, MONDAY + dt.timedelta(hours=28 * 24 * k / len(lines))) for k, (q, t) in enumerate(lines)]


def matches(values, text):
    clauses = [c.split("=") for c in text.lower().split(";") if c]
    return all(name in FEATURES and values[FEATURES.index(name)] == float(v) for name, v in clauses)


def test_reasons_are_the_most_asked_texts(spark):
    rng = random.Random(4)
    rows = {i: [float(rng.randrange(3)) for _ in FEATURES] for i in range(25)}
    lines = made_up_log(rng, 200)
    asked = defaultdict(set)
    for q, text, _ in lines:
        if "col_9" not in text and text:
            asked[";".join(sorted(text.lower().replace(".0", "").split(";")))].add(q)
    best = Counter({t: len(ids) for t, ids in asked.items()})
    expected = set()
    for i, v in rows.items():
        own = sorted((t for t in best if matches(v, t)), key=lambda t: (-best[t], t))[:3]
        expected |= {(i, k, t, best[t]) for k, t in enumerate(own, 1)}
    relation = spark.createDataFrame([(i, *v) for i, v in rows.items()], f"{ID} long, " + ", ".join(f"{c} double" for c in FEATURES))
    log = spark.createDataFrame([(q, t) for q, t, _ in lines], "q_id long, conds string")
    assert {tuple(r) for r in R.selection_reasons(relation, log).collect()} == expected
