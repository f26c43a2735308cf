"""A Merkle manifest of a table, and a proof for every row that it belongs to the manifest.

Rows are hashed to leaves.  The leaves of each group (say, a source) ascend by key and are hashed sixteen at a time
until one node, the group's root, remains; the groups' roots are hashed to the table's root in the same way.

Proofs are made block by block.  A block of consecutive leaves can derive most nodes above them, so it works out
which nodes it lacks, fetches each of those once, derives the rest, and expands the proofs of its leaves locally.
No text and no proof is shuffled, only digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvalue.llm.storage import written

#: Nodes hashed to one node of the level above.
ARITY = 16
#: Consecutive leaves whose proofs are made together.
BLOCK = ARITY**3
#: The tree over the groups' roots; a group's tree is numbered by the position of its first leaf.
TOP = -1


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, a null as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """The rows, written in the given order, with their ``position`` in it from 0.

    Spark sorts by ranges; only the sizes of the written ranges, one number for each, are added up in one place.
    """
    placed = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), name
    )
    part = F.shiftright("_place", 33)
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    before = accumulate([0, *(count for _, count in sizes)])
    starts = rows.sparkSession.createDataFrame([(p, start) for (p, _), start in zip(sizes, before)], "_part long, _start long")
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn("position", F.col("_start") + within).drop("_place", "_part", "_start")


def tree_levels(nodes: DataFrame, name: str) -> DataFrame:
    """All levels above and including ``nodes`` (``tree, size, index, digest``; size: nodes of that level in the tree)."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    level = nodes.select(F.lit(0).alias("level"), "tree", "size", "index", "digest")
    levels = level
    for height in range(1, 64):
        if size <= 1:
            break
        size = -(-size // ARITY)
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        level = written(
            level.where("size > 1").groupBy("tree", "size", F.expr(f"index div {ARITY}").alias("above")).agg(run.alias("run")).select(
                F.lit(height).alias("level"), "tree", F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"),
                F.col("above").alias("index"), F.sha2(F.array_join(F.transform("run", lambda n: n["digest"]), ""), 256).alias("digest"),
            ),
            name,
        )
        levels = levels.unionByName(level)
    return levels


def missing_nodes(low: int, high: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and index of the siblings that the leaves ``low`` to ``high`` of a tree of ``size`` leaves cannot derive."""
    level = 0
    while size > 1:
        first, last = low - low % ARITY, min(high - high % ARITY + ARITY, size) - 1
        yield from ((level, i) for i in chain(range(first, low), range(high + 1, last + 1)))
        low, high, size, level = low // ARITY, high // ARITY, -(-size // ARITY), level + 1


def _request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = [
            (r["block"], r["tree"], level, index)
            for r in batch.to_pylist() for level, index in missing_nodes(r["low"], r["high"], r["size"])
        ]
        columns = zip(*wanted) if wanted else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "tree", "level", "index"])


def _hash(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def climb(known: list[str], low: int, size: int, fetched: Mapping[tuple[int, int], str]) -> tuple[list[tuple[int, list[str]]], str]:
    """Whole runs of siblings around the nodes from ``low`` on, level by level with the first one's index, and the root."""
    levels, level = [], 0
    while size > 1:
        end = low + len(known)
        first, last = low - low % ARITY, min(-(-end // ARITY) * ARITY, size)
        row = [fetched[level, i] for i in range(first, low)] + known + [fetched[level, i] for i in range(end, last)]
        levels.append((first, row))
        known = [_hash(row[k : k + ARITY]) for k in range(0, len(row), ARITY)]
        low, size, level = low // ARITY, -(-size // ARITY), level + 1
    return levels, known[0]


def path(levels: list[tuple[int, list[str]]], index: int) -> Iterator[tuple[list[str], list[str]]]:
    """The siblings before and after a node and after each node above it."""
    for first, row in levels:
        at = index - first
        begin = at - at % ARITY
        yield row[begin:at], row[at + 1 : begin + ARITY]
        index //= ARITY


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """All proofs of one block."""
    nodes: dict[int, dict[tuple[int, int], str]] = {}
    for r in fetched.to_pylist():
        nodes.setdefault(r["tree"], {})[r["level"], r["index"]] = r["digest"]
    trees: dict[int, list[dict]] = {}
    for r in leaves.drop_columns(["key"]).append_column("row", pa.array(range(leaves.num_rows))).to_pylist():
        trees.setdefault(r["tree"], []).append(r)
    groups = []
    for tree, rows in sorted(trees.items()):
        rows.sort(key=lambda r: r["index"])
        groups.append((rows, *climb([r["leaf"] for r in rows], rows[0]["index"], rows[0]["size"], nodes.get(tree, {}))))
    first = groups[0][0][0]
    top, root = climb([subroot for _, _, subroot in groups], first["group_index"], first["groups"], nodes.get(TOP, {}))
    found = [()] * leaves.num_rows
    for rows, levels, subroot in groups:
        above = list(path(top, rows[0]["group_index"]))
        for r in rows:
            siblings = [*path(levels, r["index"]), *above]
            folded = r["received"]
            for left, right in siblings:
                folded = _hash([*left, folded, *right])
            found[r["row"]] = (r["leaf"], subroot, root, [d for side in siblings for part in side for d in part], folded)
    names = ["leaf", "subroot", "root", "proof", "folded_root"]
    types = [pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
    return pa.Table.from_arrays([leaves.column("key"), *(pa.array(c, t) for c, t in zip(zip(*found), types))], names=["key", *names])


def prove_rows(
    rows: DataFrame, fields: Sequence[str], group: str, key: str, received: Mapping[str, str] | None = None
) -> DataFrame:
    """Hash a table to one root and check every row against it.

    Returns ``key, leaf, subroot, root, proof, folded_root, verified``: the row's own digest, its group's root and the
    table's, the digests of all siblings from the row's level up, and the root that follows from them and the row.
    ``received`` names, by field, the columns that hold a field as it was received; the row is checked with those
    values, against a manifest and proof of the original ones, so ``verified`` is false where they differ.

    A null group comes first.  Rows with equal group and key are leaves of their own, ordered by digest; a null key
    comes before others.  An empty table gives no rows.  Columns that are not named are left out.
    """
    leaf = row_digest([rows[f] for f in fields])
    arrived = row_digest([rows[(received or {}).get(f, f)] for f in fields])
    # Written before they are sorted, since sorting by ranges looks at its input twice.
    hashed = written(rows.select(rows[group].alias("group"), rows[key].alias("key"), leaf.alias("leaf"), arrived.alias("received")), "row-digests")
    leaves = numbered(hashed, ["group", "key", "leaf"], "leaves")
    groups = numbered(leaves.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("size")), ["tree"], "groups")
    groups = groups.withColumnRenamed("position", "group_index")
    n_groups = groups.count()
    by_block = groups.select("*", F.explode(F.expr(f"sequence(tree div {BLOCK}, (tree + size - 1) div {BLOCK})")).alias("block"))
    # Matching within blocks keeps a large group from being one key.
    leaves = leaves.withColumn("own_block", F.expr(f"position div {BLOCK}"))
    named = by_block.withColumnRenamed("group", "own_group")
    leaves = written(
        leaves.join(named, (F.col("own_block") == F.col("block")) & F.col("group").eqNullSafe(F.col("own_group"))).select(
            "block", "key", "leaf", "received", "tree", "size", (F.col("position") - F.col("tree")).alias("index"),
            "group_index", F.lit(n_groups).cast("long").alias("groups"),
        ),
        "placed-leaves",
    )
    nodes = tree_levels(leaves.select("tree", "size", "index", F.col("leaf").alias("digest")), "tree-levels")
    subroots = nodes.where("size = 1").select("tree", "digest").join(groups.select("tree", "group_index"), "tree")
    top = tree_levels(
        subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("size"), F.col("group_index").alias("index"), "digest"),
        "top-levels",
    )
    spans = by_block.select(
        "block", "tree", F.greatest(F.lit(0), F.col("block") * BLOCK - F.col("tree")).alias("low"),
        (F.least(F.col("tree") + F.col("size"), (F.col("block") + 1) * BLOCK) - F.col("tree") - 1).alias("high"), "size",
    ).unionByName(
        by_block.groupBy("block").agg(
            F.lit(TOP).cast("long").alias("tree"), F.min("group_index").alias("low"), F.max("group_index").alias("high"),
            F.lit(n_groups).cast("long").alias("size"),
        )
    )
    wanted = spans.mapInArrow(_request, "block long, tree long, level int, index long")
    fetched = wanted.join(nodes.unionByName(top).drop("size"), ["tree", "level", "index"])
    kind = rows.schema[key].dataType.simpleString()
    proved = leaves.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        _expand, f"key {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string"
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("key", key)
