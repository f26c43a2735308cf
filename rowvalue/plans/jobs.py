"""Named end-to-end jobs over a data folder.

Each job takes a session and the folder holding the tables (``tuples``,
``query_log``, ``picked_rows``, ``run_log`` as Parquet) and returns a DataFrame.
Jobs that publish results write them under :func:`rowvalue.session.output_path`
and return the written result read back, so the caller's action reads the
output instead of recomputing the plan.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvalue.operators import approx as A
from rowvalue.operators import distance as D
from rowvalue.operators import model as M
from rowvalue.operators import evaluation as E
from rowvalue.operators.incremental import PopularityState
from rowvalue.operators import reports as R
from rowvalue.operators import runlog as RL
from rowvalue.operators import features as Fe
from rowvalue.operators import selection as S
from rowvalue.operators import workload as W
from rowvalue.session import output_path, work_table
from rowvalue.sources import files
from rowvalue.sources.tables import FEATURES, ID, read_picked_rows, read_query_log, read_run_log, read_tuples

BUDGET = 500

SELECTION_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("pop", T.LongType())]
)
IMPORTANCE_SCHEMA = T.StructType(SELECTION_SCHEMA.fields + [T.StructField("importance", T.DoubleType())])


def _quarantine(spark: SparkSession, log: DataFrame, name: str) -> None:
    """Set the log's invalid lines aside, with their reason, in the job's quarantine table."""
    files.write_table(W.bad_lines(log), output_path(spark, f"{name}/quarantine"))


def _publish(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    path = output_path(spark, f"{name}/selection")
    files.write_csv(df, path)
    return files.read_csv(spark, path, schema)


# ---------------------------------------------------------------- popularity


def popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity of every row: distinct query ids with a valid line that returns it."""
    return W.popularity(read_tuples(spark, data_dir), read_query_log(spark, data_dir))


def popularity_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity of every row split by the client that sent the queries: whose workload a selection serves."""
    return R.popularity_by_client(read_tuples(spark, data_dir), read_query_log(spark, data_dir))


def workload_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table: distinct (row_id, q_id) where a valid line of q_id returns the row."""
    return W.hits(read_tuples(spark, data_dir), read_query_log(spark, data_dir))


QUERY_ANSWER_TEXT = " COL_3 = 7.0 ;;junk;col_5=0"


def query_answer(spark: SparkSession, data_dir: str, conds: str = QUERY_ANSWER_TEXT) -> DataFrame:
    """Rows on which every clause of one query text holds, with their features."""
    return W.answer(read_tuples(spark, data_dir), conds).select(ID, *FEATURES)


def select_by_popularity(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Keep the T rows the workload returns most often; write them as a header CSV folder.

    Invalid query lines are set aside in a quarantine table first.
    """
    tuples, log = read_tuples(spark, data_dir), read_query_log(spark, data_dir)
    _quarantine(spark, log, "select_by_popularity")
    scored = W.scored(tuples, log)
    top = S.top_by_pop(scored, t).select(ID, *FEATURES, "pop")
    return _publish(spark, top, "select_by_popularity", SELECTION_SCHEMA)


def selection_reasons(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Why the popularity selection keeps each row: the three queries that ask for it most."""
    kept = work_table(S.top_by_pop(_scored(spark, data_dir), t), "kept-rows")
    return R.selection_reasons(kept, read_query_log(spark, data_dir))


# ---------------------------------------------------------------- relation


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.distinct_rows(read_tuples(spark, data_dir))


def ingest_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw relation into a clean table of one row per row id and write it."""
    clean = _rows(spark, data_dir).select(ID, *FEATURES)
    path = output_path(spark, "ingest_tuples/relation")
    files.write_table(clean, path)
    return spark.read.schema(clean.schema).parquet(path)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each feature over distinct rows."""
    return Fe.column_moments(_rows(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature rescaled to mean 0 and standard deviation 1 over distinct rows."""
    return Fe.standardize(_rows(spark, data_dir).select(ID, *FEATURES))


SAMPLE_RATE = 0.1
SAMPLE_SEED = 42


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of the distinct rows (md5 of '42:<row_id>')."""
    return Fe.seeded_sample(_rows(spark, data_dir).select(ID, *FEATURES), SAMPLE_RATE, SAMPLE_SEED)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every row of a relation without ids a unique, stable id; written once so ids persist."""
    bare = read_tuples(spark, data_dir).select(*FEATURES)
    path = output_path(spark, "assign_row_ids/relation")
    files.write_table(Fe.assign_row_ids(bare), path)
    return spark.read.parquet(path)


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors shared by several distinct rows."""
    return Fe.duplicate_vectors(_rows(spark, data_dir))


# ---------------------------------------------------------------- dissimilarity


def dissimilarity_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's mean Euclidean distance to the rows at non-zero distance (exact, all pairs)."""
    return D.euclidean_dissimilarity(_rows(spark, data_dir))


def dissimilarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's mean cosine distance to all complete rows, itself included (closed form)."""
    return D.cosine_dissimilarity(_rows(spark, data_dir))


def dissimilarity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper bounds on every complete row's Euclidean dissimilarity from the mean vector."""
    return D.mean_bounds(_rows(spark, data_dir))


def importance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """pop, Euclidean dissim and their product for every row, written as a reusable table."""
    tuples, log = read_tuples(spark, data_dir), read_query_log(spark, data_dir)
    rows = W.distinct_rows(tuples)
    pop = W.popularity_scores(rows, W.valid_lines(log))
    dis = D.euclidean_dissimilarity(rows)
    out = pop.join(dis, ID).select(ID, "pop", "dissim", (F.col("pop") * F.col("dissim")).alias("importance"))
    path = output_path(spark, "importance_scores/scores")
    files.write_table(out, path)
    return spark.read.schema(out.schema).parquet(path)


def _select_importance(
    spark: SparkSession,
    data_dir: str,
    name: str,
    t: int,
    distance: str = "euclidean",
    standardized: bool = False,
    rate: float | None = None,
) -> DataFrame:
    tuples, log = read_tuples(spark, data_dir), read_query_log(spark, data_dir)
    _quarantine(spark, log, name)
    rows = W.distinct_rows(tuples).select(ID, *FEATURES)
    pop = W.popularity_scores(rows, W.valid_lines(log))
    if standardized:
        rows = Fe.standardize(rows)
    if rate is not None:
        rows = Fe.seeded_sample(rows, rate, SAMPLE_SEED)
    scored = rows.join(pop, ID)
    if distance == "cosine":
        ranked = scored.join(D.cosine_dissimilarity(rows), ID).withColumn(
            "importance", F.col("pop") * F.col("dissim")
        )
    else:
        ranked = D.importance_top(scored, t)
    top = S.top_by_score(ranked, t, "importance").select(ID, *FEATURES, "pop", "importance")
    return _publish(spark, top, name, IMPORTANCE_SCHEMA)


def select_by_importance(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Keep the T rows with the highest pop × mean Euclidean distance; write them as a header CSV folder."""
    return _select_importance(spark, data_dir, "select_by_importance", t)


def select_by_importance_cosine(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Keep the T rows with the highest pop × mean cosine distance."""
    return _select_importance(spark, data_dir, "select_by_importance_cosine", t, distance="cosine")


def select_by_importance_standardized(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Importance selection on z-scored features, returning the standardised features."""
    return _select_importance(spark, data_dir, "select_by_importance_standardized", t, standardized=True)


def select_by_importance_sampled(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Importance selection on a seeded 10% sample: sampled rows compete against sampled rows only."""
    return _select_importance(spark, data_dir, "select_by_importance_sampled", t, rate=SAMPLE_RATE)


# ---------------------------------------------------------------- workload reports


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_query_log(spark, data_dir)


def quarantine_bad_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query line that cannot be evaluated, once per (q_id, conds, issued_at), with reason and token."""
    return W.bad_lines(_log(spark, data_dir))


INGEST_SCHEMA = T.StructType(
    [
        T.StructField("q_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("clauses", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())]))),
    ]
)


def ingest_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the log: valid lines to a workload table, invalid ones to a quarantine table.

    A line logged again (same q_id, conds, issued_at) is kept once with its earliest logged_at.
    """
    log = _log(spark, data_dir)
    parsed = W.parse_lines(log)
    first = parsed.groupBy("q_id", "conds", "issued_at").agg(
        F.min_by(F.struct("logged_at", "source", "valid", "clauses"), F.col("logged_at")).alias("f")
    )
    valid = first.where("f.valid").select(
        "q_id", "issued_at", F.col("f.logged_at").alias("logged_at"), F.col("f.source").alias("source"),
        F.transform("f.clauses", lambda c: F.struct(c["name"], c["value"])).alias("clauses"),
    )
    files.write_table(W.bad_lines(log), output_path(spark, "ingest_workload/quarantine"))
    path = output_path(spark, "ingest_workload/workload")
    files.write_table(valid, path)
    return spark.read.schema(INGEST_SCHEMA).parquet(path)


def canonical_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct queries in canonical spelling with how many ids and lines ask each."""
    return R.canonical_queries(_log(spark, data_dir))


def hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 canonical queries asked by the most distinct ids."""
    return R.hot_queries(_log(spark, data_dir), 20)


def attribute_value_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct queries constrain each column to each value."""
    return R.attribute_value_demand(_log(spark, data_dir))


def signature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workload profiled by the set of columns each query constrains."""
    return R.signature_profile(_log(spark, data_dir))


def source_workload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and quality of the workload per client."""
    return R.source_workload_summary(_log(spark, data_dir))


def daily_workload_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality report of the query log."""
    return R.daily_workload_health(_log(spark, data_dir))


def query_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows returned by each query id, and its valid lines."""
    return R.query_selectivity(_rows(spark, data_dir), _log(spark, data_dir))


def unmatched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid queries that return no row, and whether each is self-contradictory."""
    return R.unmatched_queries(_rows(spark, data_dir), _log(spark, data_dir))


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows no constraining query returns."""
    return R.cold_rows(_rows(spark, data_dir), _log(spark, data_dir))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows have each popularity value."""
    return R.popularity_histogram(popularity(spark, data_dir))


def cut_off_ties(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """The popularity cut-off of a top-T selection and the ties around it."""
    return R.cut_off_ties(popularity(spark, data_dir).persist(), t)


RECENT_WINDOW = (datetime(2026, 3, 18), datetime(2026, 4, 1))
MONTHS = ((datetime(2026, 2, 1), datetime(2026, 3, 1)), (datetime(2026, 3, 1), datetime(2026, 4, 1)))


def recent_popularity_window(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """The T rows most popular among queries issued in the latest two weeks."""
    rows, log = _rows(spark, data_dir), _log(spark, data_dir)
    pop = R.window_popularity(rows, log, *RECENT_WINDOW).withColumnRenamed("pop", "pop_recent")
    return S.top_by_pop(pop, t, score="pop_recent")


def popularity_trend(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The rows whose popularity rose most from February's queries to March's."""
    rows, log = _rows(spark, data_dir), _log(spark, data_dir)
    feb = R.window_popularity(rows, log, *MONTHS[0]).withColumnRenamed("pop", "pop_feb")
    mar = R.window_popularity(rows, log, *MONTHS[1]).withColumnRenamed("pop", "pop_mar")
    both = feb.join(mar, ID).withColumn("change", F.col("pop_mar") - F.col("pop_feb"))
    return S.top_by_pop(both, top, score="change").select(ID, "pop_feb", "pop_mar", "change")


# ---------------------------------------------------------------- saved selections


def _picked(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_picked_rows(spark, data_dir)


def selection_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the saved selection files an evaluation reads, labelled by method."""
    return E.selection_files(_picked(spark, data_dir))


def diversity_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pairwise Euclidean distance within each saved selection."""
    return D.group_euclidean_diversity(_picked(spark, data_dir), "file_name")


def diversity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pairwise cosine distance within each saved selection."""
    return D.group_cosine_diversity(_picked(spark, data_dir), "file_name")


def selection_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-id overlap of every pair of evaluated selections."""
    return E.pairwise_jaccard(E.selection_files(_picked(spark, data_dir)), "file_name")


def selection_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairwise Euclidean distance inside the first saved importance selection."""
    picked = _picked(spark, data_dir)
    name = E.first_file(picked, "method2_")
    rows = picked.where((F.col("file_name") == F.lit(name)) & D.complete(picked)).select(ID, *FEATURES)
    a, b = rows.alias("a"), rows.alias("b")
    dist = F.sqrt(sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in FEATURES), F.lit(0.0)))
    # The pairs are the output itself; a selection is at most its budget of rows.
    return a.join(b, F.col(f"a.{ID}") < F.col(f"b.{ID}")).select(
        F.col(f"a.{ID}").alias("row_a"), F.col(f"b.{ID}").alias("row_b"), dist.alias("distance")
    )


def selection_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved file checked against its name and the current relation."""
    picked = _picked(spark, data_dir)
    ids = _rows(spark, data_dir).select(ID)
    per_file = picked.groupBy("file_name").agg(
        F.count("*").alias("rows"), F.count_distinct(ID).alias("distinct_ids")
    )
    missing = (
        picked.select("file_name", ID).distinct().join(ids, ID, "left_anti")
        .groupBy("file_name").agg(F.count("*").alias("missing_ids"))
    )
    name = F.col("file_name")
    out = per_file.join(missing, "file_name", "left").select(
        "file_name",
        files.method_of(name).alias("method"),
        files.budget_of(name).alias("budget"),
        "rows",
        "distinct_ids",
        F.coalesce(F.col("missing_ids"), F.lit(0)).cast("long").alias("missing_ids"),
    )
    return out.withColumn(
        "size_ok", F.when(F.col("budget").isNotNull(), F.col("rows") == F.col("budget"))
    ).withColumn("evaluated", files.taking_part(name))


def stale_selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rows whose stored popularity differs from today's, or whose row is gone."""
    sel = E.selection_files(_picked(spark, data_dir))
    kept = read_tuples(spark, data_dir).join(sel.select(ID).distinct(), ID, "left_semi")
    pop = W.popularity(kept, read_query_log(spark, data_dir)).withColumnRenamed("pop", "current_pop")
    joined = sel.select("file_name", ID, F.col("pop").alias("saved_pop")).join(pop, ID, "left")
    return joined.where(
        F.col("current_pop").isNull() | (F.col("current_pop") != F.col("saved_pop"))
    ).select("file_name", ID, "saved_pop", "current_pop")


def workload_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answerable queries that each evaluated selection can still answer.

    Answerable ids come from per-id match counts (no hit table); coverage needs
    hits only for the rows kept in the files, a set bounded by their budgets.
    """
    sel = E.selection_files(_picked(spark, data_dir))
    rows = _rows(spark, data_dir)
    valid = W.valid_lines(_log(spark, data_dir))
    answerable = W.query_match_counts(rows, valid).where(F.col("matched") > 0).count()
    kept = sel.select("file_name", ID).distinct()
    kept_rows = rows.join(kept.select(ID).distinct(), ID, "left_semi")
    hit = W.hits_of(kept_rows, valid)
    covered = kept.join(hit, ID).select("file_name", "q_id").distinct().groupBy("file_name").agg(
        F.count("*").alias("covered")
    )
    out = kept.select("file_name").distinct().join(covered, "file_name", "left").select(
        "file_name",
        F.lit(answerable).cast("long").alias("answerable"),
        F.coalesce(F.col("covered"), F.lit(0)).cast("long").alias("covered"),
    )
    return out.withColumn(
        "coverage", F.when(F.col("answerable") > 0, F.col("covered") / F.col("answerable")).otherwise(F.lit(0.0))
    )


def selection_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each evaluated file's feature means against the relation's."""
    sel = E.selection_files(_picked(spark, data_dir))
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in FEATURES]))
    kept = sel.select("file_name", entries.alias("e")).groupBy("file_name", "e.column").agg(
        F.avg("e.v").alias("kept_mean")
    )
    allm = Fe.column_moments(_rows(spark, data_dir)).select("column", F.col("mean").alias("all_mean"))
    return kept.join(F.broadcast(allm), "column").select(
        "file_name", "column", "kept_mean", "all_mean", (F.col("kept_mean") - F.col("all_mean")).alias("gap")
    )


def selection_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the first saved importance selection keeps that the first popularity selection does not."""
    picked = _picked(spark, data_dir)
    a, b = E.first_file(picked, "method2_"), E.first_file(picked, "method1_")
    rows_a = picked.where(F.col("file_name") == F.lit(a)).select(ID, "pop", "importance")
    rows_b = picked.where(F.col("file_name") == F.lit(b)).select(ID)
    return rows_a.join(rows_b, ID, "left_anti").dropDuplicates([ID])


def evaluate_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation record for the first saved importance selection against the first popularity one."""
    picked = _picked(spark, data_dir)
    f, b = E.first_file(picked, "method2_"), E.first_file(picked, "method1_")
    sel = picked.where(F.col("file_name") == F.lit(f))
    base = picked.where(F.col("file_name") == F.lit(b)).select(ID)
    rec = E.evaluate(sel, "file_name", base)
    return rec.select(
        files.method_of(F.col("file_name")).alias("method"), F.col("file_name").alias("file"),
        "rows", "imp_mean", "diversity", "imp_Rprime", "jaccard",
    )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("method", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("imp_mean", T.DoubleType()),
        T.StructField("diversity", T.DoubleType()),
        T.StructField("imp_Rprime", T.DoubleType()),
        T.StructField("jaccard", T.DoubleType()),
    ]
)


def _compare(spark: SparkSession, data_dir: str, metric: str, name: str) -> DataFrame:
    picked = _picked(spark, data_dir)
    sel = E.selection_files(picked)
    b = E.first_taking_part(picked, "method1_")
    base = sel.where(F.col("file_name") == F.lit(b)).select(ID) if b is not None else None
    rec = E.evaluate(sel, "file_name", base, metric)
    out = rec.select(
        files.method_of(F.col("file_name")).alias("method"), F.col("file_name").alias("file"),
        "rows", "imp_mean", "diversity", "imp_Rprime", "jaccard",
    )
    path = output_path(spark, f"{name}/summary")
    files.write_csv(out, path, single_file=True)
    return files.read_csv(spark, path, SUMMARY_SCHEMA)


def compare_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved selection against the first popularity selection; publish the table as CSV."""
    return _compare(spark, data_dir, "euclidean", "compare_selections")


def compare_selections_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison table with cosine diversity."""
    return _compare(spark, data_dir, "cosine", "compare_selections_cosine")


# ---------------------------------------------------------------- run log


def runtime_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime against relation size per method, the table behind the runtime chart."""
    return RL.runtime_by_size(read_run_log(spark, data_dir))


def phase_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each method spends its time."""
    return RL.phase_time_summary(read_run_log(spark, data_dir))


# ---------------------------------------------------------------- documented methods and sweeps


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir).select(ID, *FEATURES)
    pop = W.popularity_scores(rows, W.valid_lines(_log(spark, data_dir)))
    return work_table(rows.join(pop, ID), "scored-rows")


def select_by_centroid(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Keep the T rows with the highest pop × distance to the relation's mean vector (linear time)."""
    scored = S.centroid_scores(_scored(spark, data_dir), FEATURES)
    return S.top_by_score(scored, t, "score").select(ID, *FEATURES, "pop", "score")


GREEDY_SCHEMA = "row_id long, pick int, pop long, gain double"


def select_greedy(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """Greedy selection: each pick maximises pop × distance to the centre of the rows picked before it."""
    scored = _scored(spark, data_dir)
    picks = S.greedy_selection(scored, t, FEATURES)
    return spark.createDataFrame(picks, GREEDY_SCHEMA)


SWEEP_BUDGETS = (100, 500, 1000)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both selection methods at several budgets, each evaluated against the popularity selection of its budget."""
    scored = _scored(spark, data_dir)
    ranked = work_table(D.importance_top(scored, max(SWEEP_BUDGETS)), "ranked-rows")
    parts = []
    for t in SWEEP_BUDGETS:
        parts.append(S.top_by_pop(scored, t).select(F.lit("popularity").alias("method"), F.lit(t).alias("T"), ID, *FEATURES, "pop"))
        parts.append(
            S.top_by_score(ranked, t, "importance").select(
                F.lit("importance").alias("method"), F.lit(t).alias("T"), ID, *FEATURES, "pop"
            )
        )
    sel = parts[0]
    for p in parts[1:]:
        sel = sel.unionByName(p)
    sel = work_table(sel.withColumn("label", F.concat_ws(":", "method", F.col("T").cast("string"))), "selections")
    base = sel.where(F.col("method") == "popularity").select("T", ID)
    stats = sel.groupBy("label", "method", "T").agg(F.count("*").alias("rows"), F.avg("pop").alias("imp_mean"))
    div = D.group_euclidean_diversity(sel.select("label", ID, *FEATURES), "label")
    ids = sel.select("label", "T", ID).distinct()
    inter = ids.join(base, ["T", ID]).groupBy("label").agg(F.count("*").alias("_i"))
    nbase = base.groupBy("T").agg(F.count("*").alias("_nb"))
    out = (
        stats.join(div.select("label", "diversity"), "label")
        .join(inter, "label", "left")
        .join(nbase, "T")
        .withColumn("_i", F.coalesce(F.col("_i"), F.lit(0)))
    )
    either = F.col("rows") + F.col("_nb") - F.col("_i")
    return out.select(
        "method", F.col("T").cast("int"), "rows", "imp_mean", "diversity",
        (F.col("imp_mean") * F.col("diversity")).alias("imp_Rprime"),
        F.when(either > 0, F.col("_i") / either).otherwise(F.lit(0.0)).alias("jaccard"),
    )


# ---------------------------------------------------------------- approximate scores and the model


def approx_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity without a per-row distinct count.

    The signed-weight plan (inclusion-exclusion over each id's alternatives)
    already replaces the per-row distinct count with a weighted sum, so the
    estimate it gives is exact and costs one join and one sum per row.
    """
    return popularity(spark, data_dir).withColumnRenamed("pop", "pop_est")


def approx_hot_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical texts asked by at least 1% of the query ids, counted on a bounded sample of the ids."""
    return A.frequent_queries(_log(spark, data_dir))


def approx_pop_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and the exact maximum of popularity."""
    return A.pop_quantiles(popularity(spark, data_dir))


def approx_dissimilarity_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's Euclidean dissimilarity within 1%, exact only where the bounds are loose."""
    return A.dissimilarity_estimate(_rows(spark, data_dir))


def approx_select_by_importance(spark: SparkSession, data_dir: str, t: int = BUDGET) -> DataFrame:
    """T rows of nearly the highest importance (at least 98% of the T-th best), estimates within 1%."""
    return A.importance_selection_estimate(_scored(spark, data_dir), t)


def approx_importance_sampled_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's importance against a seeded 10% sample of the population."""
    return A.sampled_population_importance(_scored(spark, data_dir), SAMPLE_RATE, SAMPLE_SEED)


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity from features with a random forest trained on a seeded 80% of the rows."""
    return M.popularity_model(_scored(spark, data_dir))


# ---------------------------------------------------------------- incremental upkeep

UPSERT_CUT = datetime(2026, 3, 1)


def popularity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored popularity table from lines logged before the cut, then merge the later lines.

    The merge reads only lines logged at or after the cut and updates the rows
    they change; running it again with the same lines changes nothing.
    """
    rows = _rows(spark, data_dir).select(ID, *FEATURES).persist()
    log = _log(spark, data_dir)
    cut = F.lit(UPSERT_CUT.replace(tzinfo=timezone.utc)).cast("timestamp")
    state = PopularityState(spark, output_path(spark, f"popularity_upsert/state-{uuid.uuid4().hex}"))
    state.build(rows, log.where(F.col("logged_at") < cut))
    return state.merge(rows, log.where(F.col("logged_at") >= cut))
