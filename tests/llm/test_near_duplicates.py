"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rowvalue.llm import near_duplicates as nd
from rowvalue.llm.components import connected_components


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edits around the limit, chains, a passage that many share, short and missing texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three", "a b c d e", "A B C D E", "É é", "é é"]
    for size in (6, 9, 14, 30, 31, 33, 60, 64, 120, 250, 700):
        words = [rng.choice(vocabulary) for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 4, 6, 8, 12):
            words = list(words)
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words[: rng.randint(int(size * 0.8), size)]))
    for _ in range(120):
        own = [rng.choice(vocabulary) for _ in range(rng.choice([5, 12, 20, 60]))]
        texts.append(" ".join(own + passage))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("often", [8, 10**9])
def test_components_equal_comparing_all_pairs(spark, rows, often, monkeypatch):
    monkeypatch.setattr(nd, "COMMON_IN_BATCH", often)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for size in [*range(1, 70), 127, 128, 300, 1000]:
        for _ in range(6):
            a = np.unique(rng.integers(0, 2**64 - 1, size, np.uint64))
            cut = rng.integers(0, size // 4 + 1)
            b = np.unique(np.append(rng.permutation(a)[cut:], rng.integers(0, 2**64 - 1, rng.integers(0, size // 3 + 1), np.uint64)))
            if nd.linked(a, b):
                common = np.sort(a[: size // 2])
                keys = [{k for parts, _ in nd.signatures(s, common) for k in parts.tolist()} for s in (a, b)]
                assert keys[0] & keys[1], (size, len(b))


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}


def test_a_large_group_in_many_tiles_makes_fewer_links_than_sets(spark, monkeypatch):
    """Made-up copies with edits of their own, so that most are linked with each other but not all with their leader."""
    monkeypatch.setattr(nd, "BLOCK", 16 * nd.LEAST_LOAD)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(80)] = f"x{rng.random()}"
        rows.append((i, " ".join(words)))
    counts = []
    linked = nd._linked

    def counted(*args):
        links = linked(*args)
        counts.append((args[0].count(), links.count()))
        return links

    monkeypatch.setattr(nd, "_linked", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows)
    assert len(counts) == 2 and all(links < members for members, links in counts)


def test_repeated_ids_and_a_very_long_text(spark):
    """Made-up rows: an id with two different texts, a repeated row, and 300,000 words beside a copy with one more."""
    long = " ".join(f"n{i % 7919}x{i % 31}" for i in range(300_000))
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (2, "g h i j k l"), (2, "g h i j k l"), (3, long), (4, long + " end"), (5, "z")]
    got = sorted((r.doc_id, r.component_id) for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 5)]


def test_histograms_tell_large_sets_apart(spark):
    """Only near copies are compared in full, also where their sizes give them histograms of different widths."""
    rng = np.random.default_rng(3)

    def drawn(size):
        return np.unique(rng.integers(0, 2**64 - 1, size, np.uint64))

    sets, near, far = [], [], []
    for size in (1000, 4000, 20_000, 60_000):
        a = drawn(size)
        first = len(sets)
        sets += [a, np.union1d(a[size // 8 :], drawn(size // 6)), np.union1d(a[: size // 2], drawn(size // 2)), drawn(size)]
        assert nd.linked(a, sets[first + 1])
        near.append((first, first + 1))
        far += [(first, first + 2), (first, first + 3)]
    rows = [(i, len(s), bytearray(nd.histogram(s))) for i, s in enumerate(sets)]
    pairs = spark.createDataFrame(near + far, "a long, b long")
    assert sorted(map(tuple, nd._possible(pairs, spark.createDataFrame(rows, "node long, size long, bins binary")).collect())) == near
