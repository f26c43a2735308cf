"""The Merkle manifest against a tree built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rowvalue.llm import merkle

FIELDS = ["doc_id", "source", "n_chars", "text"]


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def tree_by_hand(nodes):
    """The root, and for each node its siblings level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, owners = [], []
        for k in range(0, len(nodes), 16):
            run = nodes[k : k + 16]
            for j, below in enumerate(members[k : k + 16]):
                for i in below:
                    proofs[i] += run[:j] + run[j + 1 :]
            above.append(sha(run))
            owners.append([i for below in members[k : k + 16] for i in below])
        nodes, members = above, owners
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf_of(row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_by_hand([leaf for _, leaf in sorted(groups[s])]) for s in order}
    root, above = tree_by_hand([trees[s][0] for s in order])
    return sorted(
        (key, leaf, trees[s][0], root, tuple(trees[s][1][i] + above[g]))
        for g, s in enumerate(order) for i, (key, leaf) in enumerate(sorted(groups[s]))
    )


@pytest.mark.parametrize("block", [16, 48, 4096])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    sources = [None, "", "é", "a", "big", "z"]
    rows = [(i, "big" if i % 3 else sources[i * 7 % 6], i % 5 or None, f"text {i} É") for i in range(700)]
    rows += [(1000 + i, f"s{i}", None, None) for i in range(60)] + [rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, n_chars int, text string, leaf string")
    found = merkle.prove_rows(docs, FIELDS, "source", "doc_id").collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple(r.proof)) for r in found) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_only_changed_rows_fail(spark):
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), (F.col("id") % 4).cast("string").alias("source"), F.lit(1).alias("n_chars"),
        F.concat(F.lit("Row "), "id").alias("text"),
    )
    changed = docs.withColumn("seen", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    found = merkle.prove_rows(changed, FIELDS, "source", "doc_id", {"text": "seen"}).collect()
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 300, 7))
    assert len({r.root for r in found}) == 1


def test_single_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None)], "doc_id long, source string, n_chars int, text string")
    (row,) = merkle.prove_rows(docs, FIELDS, "source", "doc_id").collect()
    assert row.leaf == row.subroot == row.root == sha("----") and row.proof == [] and row.verified
    assert merkle.prove_rows(docs.where("false"), FIELDS, "source", "doc_id").count() == 0
