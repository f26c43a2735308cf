"""Vectorised distance kernels run inside Spark tasks on Arrow batches.

Spark partitions the work into blocks and shuffles them; each task receives one
block of candidate vectors and one block of population vectors and reduces all
their pairs to a few numbers per candidate with NumPy.  No (pair) row is ever
materialised in Spark, so the shuffle carries rows, not pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# The kernels travel to Python workers by value: they need only NumPy and pandas,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements of one candidate-by-population distance tile (8 bytes each).
TILE_ELEMENTS = 4_000_000


def squared_distances(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of ``a`` and ``p``.

    Coordinates are subtracted directly, so identical vectors give exactly 0.
    """
    acc = np.zeros((a.shape[0], p.shape[0]))
    for j in range(a.shape[1]):
        diff = np.subtract.outer(a[:, j], p[:, j])
        np.multiply(diff, diff, out=diff)
        acc += diff
    return acc


def distance_sums(a: np.ndarray, p: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``a``: the weighted sum of distances to ``p`` and the weight at non-zero distance."""
    sums = np.zeros(a.shape[0])
    nonzero = np.zeros(a.shape[0])
    if a.shape[0] == 0 or p.shape[0] == 0:
        return sums, nonzero
    step = max(1, TILE_ELEMENTS // p.shape[0])
    for s in range(0, a.shape[0], step):
        d = np.sqrt(squared_distances(a[s : s + step], p))
        sums[s : s + step] = d @ weights
        nonzero[s : s + step] = (d > 0) @ weights
    return sums, nonzero


def candidate_sums(cols: Sequence[str], key_cols: Sequence[str]):
    """Cogroup kernel: candidates (left) against weighted population vectors (right, column ``cnt``)."""
    cols = list(cols)
    key_cols = list(key_cols)

    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a = left[cols].to_numpy(dtype=float)
        p = right[cols].to_numpy(dtype=float)
        w = right["cnt"].to_numpy(dtype=float)
        sums, nonzero = distance_sums(a, p, w)
        out = left[key_cols].copy()
        out["dist_sum"] = sums
        out["nonzero"] = nonzero
        return out

    return kernel


def within_block_sums(cols: Sequence[str], group_cols: Sequence[str]):
    """Cogroup kernel for pairs inside one group: the sum of distances over unordered pairs.

    Left and right hold blocks ``bi`` and ``bj`` of the same group; when they are the
    same block only the pairs above the diagonal are counted.
    """
    cols = list(cols)
    group_cols = list(group_cols)

    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({**{g: [] for g in group_cols}, "dist_sum": [], "pairs": []})
        a = left[cols].to_numpy(dtype=float)
        p = right[cols].to_numpy(dtype=float)
        same = int(left["bi"].iloc[0]) == int(right["bj"].iloc[0])
        total = 0.0
        step = max(1, TILE_ELEMENTS // p.shape[0])
        for s in range(0, a.shape[0], step):
            d = np.sqrt(squared_distances(a[s : s + step], p))
            total += float(d.sum())
        if same:
            n = a.shape[0]
            total /= 2.0
            pairs = n * (n - 1) // 2
        else:
            pairs = a.shape[0] * p.shape[0]
        row = {g: [left[g].iloc[0]] for g in group_cols}
        row["dist_sum"] = [total]
        row["pairs"] = [pairs]
        return pd.DataFrame(row)

    return kernel


def pairwise_grid(cols: Sequence[str], weights_col: str | None = None):
    """Map kernel: bounds of mean distance from each row to a fixed set of cell summaries.

    Returns a function for ``mapInPandas`` given the cells as arrays (centroids,
    counts, mean squared radius, mean radius); the cells are few (bounded by the
    grid) and travel with the task.
    """
    cols = list(cols)

    def make(centroids: np.ndarray, counts: np.ndarray, msr: np.ndarray, mr: np.ndarray, key_cols: Sequence[str]):
        key_cols = list(key_cols)

        def run(batches):
            for pdf in batches:
                a = pdf[cols].to_numpy(dtype=float)
                lo = np.zeros(a.shape[0])
                hi = np.zeros(a.shape[0])
                step = max(1, TILE_ELEMENTS // max(1, centroids.shape[0]))
                for s in range(0, a.shape[0], step):
                    d2 = squared_distances(a[s : s + step], centroids)
                    d = np.sqrt(d2)
                    upper = np.minimum(np.sqrt(d2 + msr[None, :]), d + mr[None, :])
                    lower = np.maximum(d, mr[None, :] - d)
                    lo[s : s + step] = lower @ counts
                    hi[s : s + step] = upper @ counts
                out = pdf[key_cols].copy()
                out["sum_lower"] = lo
                out["sum_upper"] = hi
                yield out

        return run

    return make
