"""Dissimilarity and diversity: mean distances between rows.

Euclidean mean distance has no closed form, so exact scores need all pairs.
The plans here keep that work on executors and as small as the question allows:

- identical vectors are collapsed into ``(vector, cnt)`` first;
- exact sums run in blocked tiles (:mod:`rowvalue.operators.kernels`): both sides
  are cut into blocks of bounded size, block pairs meet in a cogroup, and each
  task reduces its tile to one sum per candidate;
- top-T questions prune candidates with cheap bounds before any exact work
  (:func:`importance_top`), which is exact because the bounds are proven.

Cosine mean distance is linear: with unit vectors u and their sum S over the
population, the mean cosine distance from t is ``1 - u(t)·S / n``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvalue.operators import kernels
from rowvalue.session import work_table
from rowvalue.sources.tables import FEATURES, ID

# Rows per block of the exact pair kernels; a task holds two blocks.
BLOCK_ROWS = 8192
# Features that a grid of cells cuts.
GRID_COLUMNS = 6


def complete(df: DataFrame, cols: Sequence[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def vector_counts(population: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct vectors of the population with ``cnt``, the number of rows holding each."""
    return population.groupBy(*cols).agg(F.count("*").alias("cnt"))


def _detached(df: DataFrame) -> DataFrame:
    """The same rows under fresh column identities, so joining them back to their source is unambiguous."""
    return df.toDF(*df.columns)


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def euclidean_sums(
    candidates: DataFrame,
    counts: DataFrame,
    cols: Sequence[str] = FEATURES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each distinct candidate vector: summed distance to the population and weight at non-zero distance.

    ``candidates`` holds vectors (duplicates are collapsed here); ``counts`` holds
    ``(vector, cnt)``.  Both sides are hashed into blocks of about ``block_rows``;
    every (candidate block, population block) pair is one cogroup task.
    """
    cols = list(cols)
    cand = work_table(candidates.select(*cols).distinct(), "candidate-vectors")
    pop = work_table(counts.select(*cols, "cnt"), "population-vectors")
    nc, npop = cand.count(), pop.count()
    cb, pb = _blocks(nc, block_rows), _blocks(npop, block_rows)
    vec_hash = F.xxhash64(*cols)
    # Block keys must have one type on both sides: the cogroup hashes them as they are.
    left = cand.withColumn("cb", F.pmod(vec_hash, F.lit(cb)).cast("int")).withColumn(
        "pb", F.explode(F.sequence(F.lit(0), F.lit(pb - 1)).cast("array<int>"))
    )
    right = pop.withColumn("pb", F.pmod(vec_hash, F.lit(pb)).cast("int")).withColumn(
        "cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)).cast("array<int>"))
    )
    schema = T.StructType(
        [T.StructField(c, T.DoubleType()) for c in cols]
        + [T.StructField("dist_sum", T.DoubleType()), T.StructField("nonzero", T.DoubleType())]
    )
    partial = (
        left.groupBy("cb", "pb")
        .cogroup(right.groupBy("cb", "pb"))
        .applyInPandas(kernels.candidate_sums(cols, cols), schema)
    )
    return partial.groupBy(*cols).agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("nonzero").cast("long").alias("nonzero")
    )


def euclidean_dissimilarity(
    rows: DataFrame,
    population: DataFrame | None = None,
    id_col: str = ID,
    cols: Sequence[str] = FEATURES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(id, dissim)``: mean distance from each row to the population rows at non-zero distance.

    The population defaults to the rows with every feature present.  Rows with a
    missing feature, and rows with no population row at non-zero distance, get null.
    """
    cols = list(cols)
    if population is None:
        population = rows.where(complete(rows, cols))
    counts = vector_counts(population, cols)
    cand = rows.where(complete(rows, cols)).select(*cols)
    sums = _detached(euclidean_sums(cand, counts, cols, block_rows))
    scored = rows.select(id_col, *cols).join(sums, cols, "left")
    return scored.select(
        id_col,
        F.when(F.col("nonzero") > 0, F.col("dist_sum") / F.col("nonzero")).alias("dissim"),
    )


def _unit(cols: Sequence[str]) -> list[Column]:
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0)))
    return [F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)).alias(f"_u_{c}") for c in cols]


def cosine_dissimilarity(
    rows: DataFrame, population: DataFrame | None = None, id_col: str = ID, cols: Sequence[str] = FEATURES
) -> DataFrame:
    """``(id, dissim)``: mean cosine distance from each row to every population row, itself included.

    ``dissim = 1 - u(t)·S / n`` with u the unit vector (zero for a zero vector) and
    S the sum of unit vectors over the n population rows.  One aggregate pass and
    one projection; the aggregate is d + 1 numbers.
    """
    cols = list(cols)
    if population is None:
        population = rows.where(complete(rows, cols))
    agg = population.select(*_unit(cols)).agg(
        F.count("*").alias("n"), *[F.sum(f"_u_{c}").alias(f"s_{c}") for c in cols]
    ).first()
    n = agg["n"]
    units = rows.select(id_col, *cols).withColumns({f"_u_{c}": u for c, u in zip(cols, _unit(cols))})
    if not n:
        return units.select(id_col, F.lit(None).cast("double").alias("dissim"))
    dot = sum((F.col(f"_u_{c}") * F.lit(float(agg[f"s_{c}"])) for c in cols), F.lit(0.0))
    return units.select(
        id_col, F.when(complete(units, cols), F.lit(1.0) - dot / F.lit(float(n))).alias("dissim")
    )


def mean_bounds(rows: DataFrame, id_col: str = ID, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Cheap bounds on each population row's Euclidean dissimilarity from the population mean.

    With m the mean vector, V the summed population variance, n the population
    size and c the rows sharing t's vector: ``d(t, m) n/(n-c) <= dissim(t) <=
    sqrt(d(t, m)^2 + V) n/(n-c)`` (Jensen's inequality, both ways).  Null when c = n.
    """
    cols = list(cols)
    population = rows.where(complete(rows, cols))
    stats = population.agg(
        F.count("*").alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.var_pop(c).alias(f"v_{c}") for c in cols],
    ).first()
    n = stats["n"] or 0
    v_total = float(sum((stats[f"v_{c}"] or 0.0) for c in cols))
    counts = vector_counts(population, cols).withColumnRenamed("cnt", "_c")
    d2 = sum(((F.col(c) - F.lit(float(stats[f"m_{c}"] or 0.0))) ** 2 for c in cols), F.lit(0.0))
    scale = F.lit(float(n)) / (F.lit(float(n)) - F.col("_c"))
    with_c = population.select(id_col, *cols).join(counts, cols)
    return with_c.select(
        id_col,
        F.when(F.col("_c") < n, F.sqrt(d2) * scale).alias("lower"),
        F.when(F.col("_c") < n, F.sqrt(d2 + F.lit(v_total)) * scale).alias("upper"),
    )


def grid_cell(population: DataFrame, cols: Sequence[str], bins: int, tail: float) -> Column:
    """The grid cell of a row: for each feature, how many of its approximate quantiles lie below the value.

    The extreme ``tail`` of each side has cells of its own, so rare far-out values do not widen the rest.  Of many
    features only the ``GRID_COLUMNS`` that vary most are cut, so there are at most (bins + 2)^GRID_COLUMNS cells.
    """
    if len(cols) > GRID_COLUMNS:
        spread = population.agg(*[F.stddev_pop(c).alias(c) for c in cols]).first()
        cols = sorted(cols, key=lambda c: -(spread[c] or 0.0))[:GRID_COLUMNS]
    probs = [tail] + [i / bins for i in range(1, bins)] + [1.0 - tail]
    parts = []
    for c, edges in zip(cols, population.approxQuantile(list(cols), probs, 0.0005)):
        parts.append(sum((F.when(F.col(c) > F.lit(float(cut)), 1).otherwise(0) for cut in sorted(set(edges))), F.lit(0)))
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def grid_bounds(
    rows: DataFrame,
    id_col: str = ID,
    cols: Sequence[str] = FEATURES,
    bins: int = 4,
    tail: float = 0.001,
) -> DataFrame:
    """Tighter bounds on each population row's Euclidean dissimilarity from a grid of cells.

    Each feature is cut at approximate quantiles (:func:`grid_cell`), the
    population is summarised per cell (count, centroid, mean radius and mean
    squared radius), and the mean distance to each cell's rows is bounded from
    both sides.  The number of cells is at most (bins + 2)^d, a bound fixed by the
    schema, so the summary is shipped to every task.  Returns ``(id, lower, upper)``
    for population rows; null when all population rows share one vector.
    """
    cols = list(cols)
    population = work_table(rows.where(complete(rows, cols)).select(id_col, *cols), "population")
    cell = grid_cell(population, cols, bins, tail)
    tagged = population.withColumn("_cell", cell)
    cents = tagged.groupBy("_cell").agg(F.count("*").alias("_n"), *[F.avg(c).alias(f"_m_{c}") for c in cols])
    radius2 = sum(((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in cols), F.lit(0.0))
    cells = (
        tagged.join(F.broadcast(cents), "_cell")
        .groupBy("_cell", "_n", *[f"_m_{c}" for c in cols])
        .agg(F.avg(radius2).alias("_msr"), F.avg(F.sqrt(radius2)).alias("_mr"))
        .collect()
    )
    import numpy as np

    centroids = np.array([[r[f"_m_{c}"] for c in cols] for r in cells], dtype=float).reshape(len(cells), len(cols))
    counts = np.array([r["_n"] for r in cells], dtype=float)
    msr = np.array([r["_msr"] for r in cells], dtype=float)
    mr = np.array([r["_mr"] for r in cells], dtype=float)
    n = float(counts.sum())
    run = kernels.pairwise_grid(cols)(centroids, counts, msr, mr, [id_col])
    schema = T.StructType(
        [rows.schema[id_col], T.StructField("sum_lower", T.DoubleType()), T.StructField("sum_upper", T.DoubleType())]
    )
    sums = population.mapInPandas(run, schema)
    same = vector_counts(population, cols).withColumnRenamed("cnt", "_c")
    with_c = population.join(same, cols).select(id_col, "_c")
    joined = sums.join(with_c, id_col)
    denom = F.lit(n) - F.col("_c")
    return joined.select(
        id_col,
        F.when(denom > 0, F.col("sum_lower") / denom).alias("lower"),
        F.when(denom > 0, F.col("sum_upper") / denom).alias("upper"),
    )


def importance_top(
    scored: DataFrame,
    t: int,
    population: DataFrame | None = None,
    id_col: str = ID,
    cols: Sequence[str] = FEATURES,
    block_rows: int = BLOCK_ROWS,
    use_grid: bool = True,
) -> DataFrame:
    """The rows that can reach the top ``t`` by ``pop × dissim``, with exact ``dissim`` and ``importance``.

    ``scored`` has the id, the features and ``pop`` (one row per id).  Bounds on
    dissimilarity give bounds on importance; with tau the t-th largest lower
    bound, a row whose upper bound is below tau cannot be in the top t, so exact
    all-pairs work is done only for the rest.  The result holds every row that
    can be selected (rows without a score included, with null) and is meant to
    be ranked by :func:`rowvalue.operators.selection.top_by_score`.
    """
    cols = list(cols)
    rows = work_table(scored, "scored-rows")
    if population is None:
        population = rows.where(complete(rows, cols))
    bounds = (grid_bounds if use_grid else mean_bounds)(population, id_col, cols)
    b = work_table(
        rows.join(bounds, id_col, "left").withColumns(
            {"_lo": F.col("pop") * F.col("lower"), "_hi": F.col("pop") * F.col("upper")}
        ),
        "importance-bounds",
    )
    lows = b.where(F.col("_lo").isNotNull()).orderBy(F.col("_lo").desc()).limit(t).agg(
        F.count("*").alias("k"), F.min("_lo").alias("tau")
    ).first()
    if lows["k"] < t:
        keep = F.lit(True)
    else:
        tau = float(lows["tau"]) * (1 - 1e-9) - 1e-6
        keep = F.col("_hi").isNull() | (F.col("_hi") * (1 + 1e-9) >= F.lit(tau))
    cand = b.where(keep).drop("_lo", "_hi", "lower", "upper")
    counts = vector_counts(population, cols)
    sums = _detached(euclidean_sums(cand.where(complete(cand, cols)).select(*cols), counts, cols, block_rows))
    out = cand.join(sums, cols, "left").withColumn(
        "dissim", F.when(F.col("nonzero") > 0, F.col("dist_sum") / F.col("nonzero"))
    )
    return out.withColumn("importance", F.col("pop") * F.col("dissim")).drop("dist_sum", "nonzero")


def group_euclidean_diversity(
    df: DataFrame, group_col: str, cols: Sequence[str] = FEATURES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(group, usable, diversity)``: mean Euclidean distance over unordered pairs of each group's complete rows.

    Zero distances count.  Each group is cut into blocks of about ``block_rows``;
    block pairs ``bi <= bj`` meet in a cogroup and reduce to one sum, so a large
    group is spread over many tasks and no pair is ever a row.
    """
    cols = list(cols)
    usable = df.where(complete(df, cols))
    sizes = usable.groupBy(group_col).agg(F.count("*").alias("usable"))
    nb = F.greatest(F.lit(1), F.ceil(F.col("usable") / F.lit(block_rows)).cast("int"))
    tagged = usable.join(sizes.withColumn("_nb", nb), group_col).withColumn(
        "_b", F.pmod(F.xxhash64(*df.columns), F.col("_nb")).cast("int")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    left = _detached(tagged).withColumn("bi", F.col("_b")).withColumn(
        "bj", F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1))
    )
    right = _detached(tagged).withColumn("bj", F.col("_b")).withColumn(
        "bi", F.explode(F.sequence(F.lit(0), F.col("_b")))
    )
    schema = T.StructType(
        [df.schema[group_col], T.StructField("dist_sum", T.DoubleType()), T.StructField("pairs", T.LongType())]
    )
    partial = (
        left.groupBy(group_col, "bi", "bj")
        .cogroup(right.groupBy(group_col, "bi", "bj"))
        .applyInPandas(kernels.within_block_sums(cols, [group_col]), schema)
    )
    sums = _detached(partial.groupBy(group_col).agg(F.sum("dist_sum").alias("s"), F.sum("pairs").alias("p")))
    groups = _detached(df.select(group_col).distinct())
    return (
        groups.join(sizes, group_col, "left")
        .join(sums, group_col, "left")
        .select(
            group_col,
            F.coalesce(F.col("usable"), F.lit(0)).cast("long").alias("usable"),
            F.when(F.col("p") > 0, F.col("s") / F.col("p")).otherwise(F.lit(0.0)).alias("diversity"),
        )
    )


def group_cosine_diversity(df: DataFrame, group_col: str, cols: Sequence[str] = FEATURES) -> DataFrame:
    """``(group, usable, diversity)``: mean cosine distance over unordered pairs, in closed form.

    With unit vectors u (zero for a zero vector, whose distance to anything is 1),
    S their sum and m the number of non-zero vectors among n:
    ``diversity = 1 - (|S|^2 - m) / (n (n - 1))``; 0 when n < 2.
    """
    cols = list(cols)
    units = df.where(complete(df, cols)).select(group_col, *_unit(cols))
    nonzero = sum((F.col(f"_u_{c}") * F.col(f"_u_{c}") for c in cols), F.lit(0.0)) > 0
    agg = units.groupBy(group_col).agg(
        F.count("*").alias("n"),
        F.count_if(nonzero).alias("m"),
        *[F.sum(f"_u_{c}").alias(f"_s_{c}") for c in cols],
    )
    s2 = sum((F.col(f"_s_{c}") * F.col(f"_s_{c}") for c in cols), F.lit(0.0))
    div = F.when(F.col("n") >= 2, F.lit(1.0) - (s2 - F.col("m")) / (F.col("n") * (F.col("n") - 1))).otherwise(0.0)
    groups = df.select(group_col).distinct()
    return groups.join(agg.select(group_col, "n", div.alias("diversity")), group_col, "left").select(
        group_col,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("usable"),
        F.coalesce(F.col("diversity"), F.lit(0.0)).alias("diversity"),
    )
