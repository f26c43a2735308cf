"""Selections on a user's own CSV files, whatever their feature columns.

The relation is a header CSV file.  Every column but ``row_id`` is a feature; cells that are not numbers are null.  A
file without ``row_id`` gets new ids, one for each line.  The workload is a header CSV file with ``q_id`` and ``conds``,
whose clauses may name the relation's columns.  Results are written under :func:`rowvalue.session.output_path`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvalue.operators import distance as D
from rowvalue.operators import workload as W
from rowvalue.operators.features import assign_row_ids
from rowvalue.operators.selection import rank_key
from rowvalue.plans.jobs import BUDGET
from rowvalue.session import output_path, work_table
from rowvalue.sources import files
from rowvalue.sources.tables import ID


class Scored(NamedTuple):
    """A relation with ``pop``, and the names of its features."""

    rows: DataFrame
    features: list[str]


def read_relation(spark: SparkSession, path: str) -> tuple[DataFrame, list[str], bool]:
    """The relation with ids and numeric features, its features, and whether the file had ids."""
    cells = files.user_csv(spark, path)
    features = [c for c in cells.columns if c.lower() != ID]
    numbers = cells.withColumns({c: files.number_of(F.col(f"`{c}`")) for c in features})
    has_ids = len(features) < len(cells.columns)
    if has_ids:
        given = next(c for c in cells.columns if c.lower() == ID)
        numbered = numbers.select(F.trim(F.col(given)).try_cast("long").alias(ID), *[F.col(f"`{c}`") for c in features])
        return W.distinct_rows(numbered), features, True
    # Written, so that the ids stay the same in all later steps.
    return work_table(assign_row_ids(numbers), "numbered-relation"), features, False


def read_workload(spark: SparkSession, path: str) -> DataFrame:
    """The query lines with a numeric ``q_id``, and ``conds``."""
    return files.user_csv(spark, path).select(F.trim("q_id").try_cast("long").alias("q_id"), "conds").where("q_id is not null")


def score_files(spark: SparkSession, relation: str, workload: str, name: str) -> Scored:
    """Popularity of every row of the relation file; invalid query lines go to the quarantine table of ``name``."""
    rows, features, has_ids = read_relation(spark, relation)
    columns = [ID, *features] if has_ids else features
    log = read_workload(spark, workload)
    files.write_table(W.bad_lines(log, columns), output_path(spark, f"{name}/quarantine"))
    pop = W.popularity_scores(rows, W.valid_lines(log, columns), ID, columns)
    return Scored(work_table(rows.join(pop, ID), "scored-rows"), features)


def _first(rows: DataFrame, t: int, features: list[str], score) -> DataFrame:
    """The first ``t`` rows by score; ties by ascending features, null first, then by id."""
    return rows.orderBy(score, *[F.asc_nulls_first(f"`{c}`") for c in features], ID).limit(t)


def _publish(df: DataFrame, name: str) -> DataFrame:
    path = output_path(df.sparkSession, name)
    files.write_csv(df, path)
    return files.read_csv(df.sparkSession, path, df.schema)


def select_from_csv(spark: SparkSession, relation: str, workload: str, t: int = BUDGET) -> DataFrame:
    """Keep the ``t`` rows of a relation file that the queries of a workload file return most often."""
    scored = score_files(spark, relation, workload, "select_from_csv")
    best = _first(scored.rows, t, scored.features, F.desc("pop"))
    return _publish(best.select(ID, *[F.col(f"`{c}`") for c in scored.features], "pop"), "select_from_csv/selection")


def evaluate_from_csv(spark: SparkSession, relation: str, workload: str, t: int = BUDGET) -> DataFrame:
    """Select by popularity and by importance from a user's files, save both selections and compare them.

    One row per method: rows kept, their mean popularity, their mean pairwise distance, the product of the two, and
    the share of rows in common with the popularity selection.
    """
    rows, features = score_files(spark, relation, workload, "evaluate_from_csv")
    ranked = D.importance_top(rows, t, id_col=ID, cols=features)
    columns = [ID, *features, "pop"]
    kept = {
        "popularity": _publish(_first(rows, t, features, F.desc("pop")).select(columns), "evaluate_from_csv/popularity"),
        "importance": _publish(
            _first(ranked, t, features, rank_key("importance")).select(*columns, "importance"), "evaluate_from_csv/importance"
        ).drop("importance"),
    }
    both = kept["popularity"].withColumn("method", F.lit("popularity")).unionByName(
        kept["importance"].withColumn("method", F.lit("importance"))
    )
    methods = F.collect_set("method")
    shared = both.groupBy(ID).agg(methods.alias("methods")).agg(F.count_if(F.size("methods") == 2).alias("shared"), F.count("*").alias("either"))
    overlap = F.when(F.col("either") > 0, F.col("shared") / F.col("either")).otherwise(F.lit(0.0))
    own = F.when(F.col("method") == "popularity", F.lit(1.0)).otherwise(overlap)
    compared = (
        both.groupBy("method").agg(F.count("*").alias("rows"), F.avg("pop").alias("imp_mean"))
        .join(D.group_euclidean_diversity(both, "method", features), "method").crossJoin(F.broadcast(shared))  # one row
        .select("method", "rows", "imp_mean", "diversity", (F.col("imp_mean") * F.col("diversity")).alias("imp_Rprime"), own.alias("jaccard"))
    )
    return _publish(compared.coalesce(1), "evaluate_from_csv/comparison")
