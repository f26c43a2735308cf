"""Ranking and top-T selection.

A global sort followed by a limit is planned by Spark as a per-partition top-T
followed by a merge of at most T rows per partition (``TakeOrderedAndProject``),
so selecting T rows never sorts the whole relation.  Ties are broken by
ascending id so selections are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvalue.operators.distance import grid_cell
from rowvalue.session import work_table
from rowvalue.sources.tables import ID

# Scores are compared after rounding to this many decimals, so that the order
# does not depend on the summation order of floating-point sums.
SCORE_DECIMALS = 6
# A greedy pass also opens cells whose bound is at least this share of the best gain.
AHEAD = 0.7


def rank_key(score: str) -> Column:
    """Descending rounded score with nulls (and NaN, folded to null) last."""
    s = F.col(score)
    return F.desc_nulls_last(F.round(F.when(~F.isnan(s), s), SCORE_DECIMALS))


def top_by_pop(scored: DataFrame, t: int, id_col: str = ID, score: str = "pop") -> DataFrame:
    """The ``t`` rows with the highest integer score, ties by ascending id."""
    return scored.orderBy(F.col(score).desc(), F.col(id_col).asc()).limit(t)


def top_by_score(scored: DataFrame, t: int, score: str, id_col: str = ID) -> DataFrame:
    """The ``t`` rows with the highest rounded double score, nulls last, ties by ascending id."""
    return scored.orderBy(rank_key(score), F.col(id_col).asc()).limit(t)


def centroid_scores(scored: DataFrame, cols, id_col: str = ID) -> DataFrame:
    """``score = pop × distance to the mean vector of the complete rows``; null for incomplete rows.

    The mean vector is d numbers from one aggregate, inlined as literals.
    """
    cols = list(cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    mean = scored.where(complete).agg(*[F.avg(c).alias(c) for c in cols]).first()
    if mean is None or mean[cols[0]] is None:
        return scored.withColumn("score", F.lit(None).cast("double"))
    d2 = sum(((F.col(c) - F.lit(float(mean[c]))) ** 2 for c in cols), F.lit(0.0))
    return scored.withColumn("score", F.when(complete, F.col("pop") * F.sqrt(d2)))


class CellIndex:
    """Candidates in grid cells, fetched cell by cell in the order of their popularity.

    The driver holds each cell's bounding box and the highest popularity not fetched yet, which bound the gain of
    everything else in the cell.  The number of cells is limited by the grid, that of fetched rows by the bounds.
    """

    def __init__(self, candidates: DataFrame, cols: Sequence[str], id_col: str):
        self.cols, self.id_col = list(cols), id_col
        cell = grid_cell(candidates, self.cols, bins=4, tail=0.001)
        self.rows = work_table(candidates.withColumn("_cell", cell), "greedy-cells")
        found = self.rows.groupBy("_cell").agg(
            F.max("pop").alias("pop"), *[F.min(c).alias(f"_lo_{c}") for c in self.cols], *[F.max(c).alias(f"_hi_{c}") for c in self.cols]
        ).collect()
        self.cells = [r["_cell"] for r in found]
        self.low = np.array([[r[f"_lo_{c}"] for c in self.cols] for r in found], dtype=float)
        self.high = np.array([[r[f"_hi_{c}"] for c in self.cols] for r in found], dtype=float)
        self.next_pop = np.array([r["pop"] for r in found], dtype=float)
        self.after = [(int(r["pop"]) + 1, 0) for r in found]
        self.wanted = np.full(len(found), 32)
        self.ids, self.pops = np.empty(0, dtype=np.int64), np.empty(0)
        self.vectors, self.free = np.empty((0, len(self.cols))), np.empty(0, dtype=bool)

    def bounds(self, centre: np.ndarray) -> np.ndarray:
        """For each cell, a gain that none of its unfetched rows exceeds; -inf for a cell without any."""
        far = np.maximum(np.abs(self.low - centre), np.abs(self.high - centre))
        return np.where(self.next_pop >= 0, np.abs(self.next_pop) * np.sqrt((far**2).sum(axis=1)), -np.inf)

    def fetch(self, chosen: np.ndarray) -> None:
        """Fetch the next most popular rows of some cells; each time a cell is chosen again, four times as many."""
        spark = self.rows.sparkSession
        places = {self.cells[i]: i for i in chosen.tolist()}
        cursors = [(c, *self.after[i], int(self.wanted[i])) for c, i in places.items()]
        cursor = spark.createDataFrame(cursors, "_cell string, _pop long, _id long, _wanted int")
        beyond = (F.col("pop") < F.col("_pop")) | ((F.col("pop") == F.col("_pop")) & (F.col(self.id_col) > F.col("_id")))
        place = F.row_number().over(Window.partitionBy("_cell").orderBy(F.col("pop").desc(), self.id_col))
        most = int(self.wanted[chosen].max()) + 1
        ranked = self.rows.join(F.broadcast(cursor), "_cell").where(beyond).withColumn("_place", place).where(F.col("_place") <= most)
        got = ranked.where(F.col("_place") <= F.col("_wanted") + 1).orderBy("_cell", "_place").collect()
        self.next_pop[chosen] = -1
        rows = []
        for r in got:
            i = places[r["_cell"]]
            if r["_place"] > r["_wanted"]:  # not taken yet: it only bounds what is left
                self.next_pop[i] = r["pop"]
            else:
                rows.append(r)
                self.after[i] = (r["pop"], r[self.id_col])
        self.wanted[chosen] *= 4
        self.ids = np.concatenate([self.ids, np.array([r[self.id_col] for r in rows], dtype=np.int64)])
        self.pops = np.concatenate([self.pops, np.array([r["pop"] for r in rows], dtype=float)])
        self.vectors = np.concatenate([self.vectors, np.array([[r[c] for c in self.cols] for r in rows], dtype=float).reshape(-1, len(self.cols))])
        self.free = np.concatenate([self.free, np.ones(len(rows), dtype=bool)])


def greedy_selection(scored: DataFrame, t: int, cols: Sequence[str], id_col: str = ID, open_cells: int = 256) -> list[tuple]:
    """Greedy selection: each round adds the row maximising ``pop × distance to the centre of the picks``.

    Exact, with few passes over the data.  Rows lie in the cells of a grid (:class:`CellIndex`).  A round is decided
    among the fetched rows once no cell's bound reaches their best gain; until then the cells with the highest bounds
    are opened, up to ``open_cells`` in one pass, along with those that later rounds are likely to need.  Of rows alike in vector and popularity only the ``t`` with the
    smallest ids can be picked, so no cell holds more copies than that.

    Returns ``[(id, pick, pop, gain)]`` for at most ``t`` rounds; gains are compared after rounding, ties go to the
    smaller id.  The first pick is the most popular row and has no gain.  Rows with a missing feature take no part.
    """
    cols = list(cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    copy = F.row_number().over(Window.partitionBy("pop", *cols).orderBy(id_col))
    usable = scored.where(complete).select(id_col, F.col("pop").cast("long").alias("pop"), *cols)
    candidates = work_table(usable.withColumn("_copy", copy).where(F.col("_copy") <= max(t, 1)).drop("_copy"), "greedy-candidates")
    first = candidates.orderBy(F.col("pop").desc(), F.col(id_col).asc()).limit(1).collect()
    if not first or t <= 0:
        return []
    picks = [(first[0][id_col], 1, int(first[0]["pop"]), None)]
    total = np.array([float(first[0][c]) for c in cols])
    index = CellIndex(candidates, cols, id_col)
    while len(picks) < t:
        centre = total / len(picks)
        gains = index.pops * np.sqrt(((index.vectors - centre) ** 2).sum(axis=1))
        rounded = np.where(index.free, np.round(gains, SCORE_DECIMALS), -np.inf)
        best = rounded.max(initial=-np.inf)
        bounds = index.bounds(centre)
        if max(best, bounds.max()) <= 0:
            return picks + _without_gain(candidates, picks, t, id_col, cols)
        if best <= 0 or bounds.max() >= best - 10.0**-SCORE_DECIMALS:
            reach = np.flatnonzero(bounds >= max(AHEAD * best, 0))
            index.fetch(reach[np.argsort(-bounds[reach], kind="stable")][:open_cells])
            index.free &= ~np.isin(index.ids, [p[0] for p in picks])
            continue
        ties = np.flatnonzero(rounded == best)
        winner = ties[np.argmin(index.ids[ties])]
        picks.append((int(index.ids[winner]), len(picks) + 1, int(index.pops[winner]), float(gains[winner])))
        index.free[winner] = False
        total = total + index.vectors[winner]
    return picks


def _without_gain(candidates: DataFrame, picks: list[tuple], t: int, id_col: str, cols: Sequence[str]) -> list[tuple]:
    """The remaining picks when no row gains anything: by id.

    That is so when all remaining rows are unpopular or equal the centre.  Only unpopular rows can move the centre,
    and rows that would gain by it are popular, so these are decided one pick at a time.
    """
    spark, more = candidates.sparkSession, []
    while len(picks) + len(more) < t:
        taken = spark.createDataFrame([(p[0],) for p in picks + more], f"{id_col} long")
        rest = candidates.join(F.broadcast(taken), id_col, "left_anti")
        centre = candidates.join(F.broadcast(taken), id_col, "left_semi").agg(*[F.avg(c).alias(c) for c in cols]).first()
        gain = F.col("pop") * F.sqrt(sum(((F.col(c) - F.lit(centre[c])) ** 2 for c in cols), F.lit(0.0)))
        idle = rest.where("pop > 0").isEmpty()
        best = rest.withColumn("_gain", gain).orderBy(F.round("_gain", SCORE_DECIMALS).desc(), F.col(id_col).asc())
        found = best.limit(t - len(picks) - len(more) if idle else 1).collect()
        if not found:
            break
        more += [(r[id_col], len(picks) + len(more) + k, int(r["pop"]), float(r["_gain"])) for k, r in enumerate(found, 1)]
    return more
