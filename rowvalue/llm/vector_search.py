"""Exact top-k search by inner product, from coarse to fine segment statistics.

A vector is cut into segments, and each is described by its mean and deviation.  For
segments of L components, L times the squared differences of means and deviations never
exceed the squared distance, so a few numbers per vector give a lower bound on distance
and with the lengths of both vectors an upper bound on their product.  Each query ranks
its candidates by the coarsest bound, scores the most promising, and drops everything
that cannot reach the k-th best score; finer segments then thin out the rest, and only
the survivors are compared component by component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one block of queries and in one block of candidates.
QUERIES, CANDIDATES = 2048, 4096
#: Segments per vector, coarse to fine.
RESOLUTIONS = (4, 16)
#: Beyond this size, sums of products leave the exact range of 64-bit floats.
EXACT = 2**53


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled by the root of its length."""
    bounds = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    parts = [x[:, a:b] for a, b in zip(bounds, bounds[1:])]
    scale = [np.sqrt(p.shape[1]) for p in parts]
    return np.column_stack([s * f(p, axis=1) for f in (np.mean, np.std) for s, p in zip(scale, parts)])


def highest_products(lengths: np.ndarray, query_length: float, query: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Upper bounds on products, from lower bounds on squared distances."""
    distance = ((stats - query) ** 2).sum(1)
    return (lengths + query_length - distance) / 2


def best_in_block(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and products of each query's k best vectors in the block, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    large = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * max(vectors.shape[1], 1) >= EXACT
    lengths, query_lengths = (vectors**2).sum(1), (queries**2).sum(1)
    stats = [(statistics(queries, s), statistics(vectors, s)) for s in RESOLUTIONS] if vectors.shape[1] else []

    def exact(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if large:
            products = [sum(int(a) * int(b) for a, b in zip(query, vectors[r])) for r in rows]
            return np.array([min(max(p, -(2**63)), 2**63 - 1) for p in products], object)
        return vectors[rows] @ query

    found = []
    for i, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[i])
        for q_stats, v_stats in stats:
            if len(alive) <= 4 * k:
                break
            bound = highest_products(lengths[alive], query_lengths[i], q_stats[i], v_stats[alive])
            first = alive[np.argpartition(-bound, 4 * k - 1)[: 4 * k]]
            least = float(np.sort(exact(query, first))[-k])
            slack = 1e-9 * (query_lengths[i] + lengths[alive] + 1)
            alive = alive[bound + slack >= least]
        scores = exact(query, alive)
        top = np.argsort(-scores, kind="stable")[:k]
        found.append((np.full(len(top), query_ids[i]), ids[alive[top]], scores[top].astype(np.int64)))
    return tuple(np.concatenate(c) if found else np.empty(0, np.int64) for c in (list(zip(*found)) or [[], [], []]))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy().astype(float)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def without_repeats(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of id and vector once."""
    names, which = np.unique(ids, return_inverse=True)
    if len(names) == len(ids):
        return ids, vectors
    first = np.unique(np.column_stack([which, vectors]), axis=0, return_index=True)[1]
    return ids[first], vectors[first]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id, embedding``.  Each component x becomes floor(256 x).  Vectors that are null or hold
    null or non-finite components take no part, a vector is no result of its own id, and ties go to smaller ids.
    Missing components at the end of a shorter vector count as zero.  Repeated rows count once.
    """
    def valid(df: DataFrame) -> DataFrame:
        number = "x is not null and not isnan(x) and abs(x) < double('infinity')"
        return df.where(f"vec_id is not null and embedding is not null and forall(embedding, x -> {number})").select(
            F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("v")
        )

    vectors, queries = valid(vectors), valid(queries)
    sizes = vectors.agg(F.count("*")).first()[0], queries.agg(F.count("*")).first()[0]
    rows, columns = -(-sizes[1] // QUERIES) or 1, -(-sizes[0] // CANDIDATES) or 1

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    asked = queries.select("vec_id", "v", block(rows).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("j"))
    offered = vectors.select("vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("i"), block(columns).alias("j"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max([0, *(t.column("v").combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (left, right) if t.num_rows)])
        # All copies of a row are in the same block; left in, they would take up places among its best.
        sides = [without_repeats(t.column("vec_id").to_numpy(), matrix(t.column("v"), width)) for t in (left, right)] if left.num_rows and right.num_rows else None
        found = best_in_block(*sides[0], *sides[1], k) if sides else [np.empty(0, np.int64)] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), found)})

    tiles = asked.groupBy("i", "j").cogroup(offered.groupBy("i", "j"))
    best = tiles.applyInArrow(run, "query_id long, vec_id long, score long").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
