"""Periodic runs against every stretch and period of small texts."""

from __future__ import annotations

import random

from rowvalue.llm import periodic_runs


def runs_by_brute_force(words):
    found = {}
    n = len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, length, period) for (s, length), period in found.items())


def made_up_words(rng):
    kind = rng.randrange(4)
    if kind == 0:
        return [rng.choice("ab") for _ in range(rng.randrange(90))]
    if kind == 1:
        return list("a" * rng.randrange(70))
    words = [rng.choice("abcdefgh") for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(1, 4)):
        phrase = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        words += phrase * rng.randrange(1, 9) + phrase[: rng.randrange(len(phrase))] + [rng.choice("abcx")]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == runs_by_brute_force(words), words


def test_long_repetitions_end_soon():
    assert periodic_runs.find_runs(["ha"] * 300_000).tolist() == [[0, 300_000, 1]]
    passage = [str(i * i % 7919) for i in range(20_000)]
    assert periodic_runs.find_runs(passage[:7000] * 3).tolist()[0][1:] == [21_000, 7000]


def test_rows_of_any_kind(spark):
    rows = [
        (1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "one two three", 0), (5, "no no no no no no no no no no no no\nend", 0),
        (5, "no no no no no no no no no no no no\nend", 0), (None, "a\u00a0b c " * 6, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.n_words): r for r in periodic_runs.periodic_runs(docs).collect()}
    assert periodic_runs.periodic_runs(docs).count() == 7
    assert [found[i, 0].collapsed for i in (1, 2, 3)] == ["", "", ""]
    assert found[4, 3].runs == [] and found[4, 3].collapsed == "one two three"
    assert [tuple(r) for r in found[5, 13].runs] == [(0, 12, 1)] and found[5, 13].collapsed == "no end"
    assert [tuple(r) for r in found[None, 12].runs] == [(0, 12, 2)] and found[None, 12].collapsed == "a\u00a0b c"
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0
