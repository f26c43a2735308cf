"""Workload and relation reports built on the parsed query log and popularity.

Every report is one declarative plan over the whole log or relation; counts of
distinct query ids are taken after a de-duplication keyed by the id, so a
text asked by a tenth of all ids does not land on one reducer.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowvalue.functions import clauses as C
from rowvalue.operators import workload as W
from rowvalue.operators.matching import matched_weights_by_owner
from rowvalue.session import work_table
from rowvalue.sources.tables import FEATURES, ID

HOUR = 3600


def _distinct_count(df: DataFrame, group: list[str], col: str, name: str) -> DataFrame:
    """Exact count of distinct ``col`` per group: de-duplicate on (group, col) first, then count.

    The de-duplication shuffles on the pair, so one hot group is spread over
    many tasks; the count that follows is combined map-side.
    """
    return df.select(*group, col).distinct().groupBy(*group).agg(F.count("*").alias(name))


def canonical_queries(log: DataFrame) -> DataFrame:
    """Distinct queries in canonical spelling: ``canonical, queries, lines``."""
    # One aggregation; the distinct count is planned in two levels keyed by
    # (canonical, q_id) first, so a text asked by a tenth of all ids is spread out.
    return W.valid_lines(log).groupBy("canonical").agg(
        F.count_distinct("q_id").alias("queries"), F.count("*").alias("lines")
    )


def hot_queries(log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` canonical texts asked by the most distinct ids, ties by text, with their rank."""
    best = canonical_queries(log).orderBy(F.col("queries").desc(), F.col("canonical").asc()).limit(top)
    # At most `top` rows remain, so a global window is cheap here.
    w = Window.orderBy(F.col("queries").desc(), F.col("canonical").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def attribute_value_demand(log: DataFrame) -> DataFrame:
    """``column, value, queries``: distinct ids constraining each column to each value."""
    clauses = W.valid_lines(log).select("q_id", F.explode("clauses").alias("c")).select(
        "q_id", F.col("c.name").alias("column"), F.col("c.value").alias("value")
    )
    return _distinct_count(clauses, ["column", "value"], "q_id", "queries")


def signature_profile(log: DataFrame) -> DataFrame:
    """``signature, queries, lines, texts`` per set of constrained columns."""
    return W.valid_lines(log).groupBy("signature").agg(
        F.count_distinct("q_id").alias("queries"),
        F.count("*").alias("lines"),
        F.count_distinct("canonical").alias("texts"),
    )


def client_of(source) -> F.Column:
    """A client name: the source trimmed of blanks and tabs, in lower case."""
    return F.lower(F.regexp_replace(source, C.EDGE_BLANKS, ""))


def source_workload_summary(log: DataFrame) -> DataFrame:
    """Per client: ``lines, queries, invalid, mean_clauses`` over all its lines, repeats included."""
    parsed = W.parse_lines(log).withColumn("client", client_of(F.col("source")))
    # The distinct count is planned as a two-level aggregation keyed by (client, q_id)
    # first, so a client sending a third of all lines is still spread over tasks;
    # keeping it in one aggregation keeps the null client as its own group.
    return parsed.groupBy("client").agg(
        F.count("*").alias("lines"),
        F.count_distinct("q_id").alias("queries"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.avg(F.when(F.col("valid"), F.size("clauses"))).alias("mean_clauses"),
    )


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> F.Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(HOUR)) * F.lit(HOUR))


def late(issued, logged, seconds: int = HOUR) -> F.Column:
    """Logged more than ``seconds`` after issue."""
    return (F.unix_micros(logged) - F.unix_micros(issued)) > F.lit(seconds * 1_000_000)


def daily_workload_health(log: DataFrame) -> DataFrame:
    """Per UTC day of issue: ``lines, repeated, empty, invalid, late`` (repeats included)."""
    parsed = W.parse_lines(log).withColumn("day", utc_day(F.col("issued_at")))
    agg = parsed.groupBy("day").agg(
        F.count("*").alias("lines"),
        F.count_if(C.is_blank(F.col("conds"))).alias("empty"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(late(F.col("issued_at"), F.col("logged_at"))).alias("late"),
    )
    distinct = log.select("q_id", "conds", "issued_at").distinct().withColumn("day", utc_day(F.col("issued_at")))
    uniq = distinct.groupBy("day").agg(F.count("*").alias("_u"))
    return agg.join(uniq, "day").select(
        "day", "lines", (F.col("lines") - F.col("_u")).alias("repeated"), "empty", "invalid", "late"
    )


def query_selectivity(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Per query id with a valid line: ``matched`` distinct rows and ``lines`` valid lines."""
    valid = W.valid_lines(log)
    matched = W.query_match_counts(rows, valid)
    lines = valid.groupBy("q_id").agg(F.count("*").alias("lines"))
    return lines.join(matched, "q_id", "left").select(
        "q_id", F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"), "lines"
    )


def unmatched_queries(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Valid query ids that return no row, and whether every valid line is self-contradictory."""
    valid = W.valid_lines(log)
    matched = W.query_match_counts(rows, valid)
    contra = valid.groupBy("q_id").agg(F.min(C.is_contradictory(F.col("clauses")).cast("int")).alias("_c"))
    return (
        contra.join(matched, "q_id", "left")
        .where(F.coalesce(F.col("matched"), F.lit(0)) == 0)
        .select("q_id", (F.col("_c") == 1).alias("contradictory"))
    )


def cold_rows(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rows no constraining valid line returns (clause-free lines ignored), with their features."""
    constraining = W.valid_lines(log).where(F.size("clauses") > 0)
    pop = W.popularity_scores(rows, constraining)
    return rows.join(pop.where(F.col("pop") == 0), ID).select(ID, *FEATURES)


def popularity_histogram(pop: DataFrame) -> DataFrame:
    """``pop, rows``: how many rows have each popularity."""
    return pop.groupBy("pop").agg(F.count("*").alias("rows"))


def cut_off_ties(pop: DataFrame, t: int) -> DataFrame:
    """The top-t cut-off: ``cutoff, above, tied, kept_tied``.

    The cut-off is the t-th largest pop (the smallest if fewer rows), found by a
    top-t; the counts are one aggregate with the cut-off as a literal.
    """
    low = pop.orderBy(F.col("pop").desc()).limit(t).agg(F.min("pop").alias("c")).first()["c"]
    if low is None:
        return pop.sparkSession.createDataFrame([], "cutoff long, above long, tied long, kept_tied long")
    counts = pop.agg(
        F.lit(low).cast("long").alias("cutoff"),
        F.count_if(F.col("pop") > low).alias("above"),
        F.count_if(F.col("pop") == low).alias("tied"),
    )
    return counts.withColumn(
        "kept_tied", (F.least(F.lit(t).cast("long"), F.col("above") + F.col("tied")) - F.col("above"))
    )


def issued_between(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Lines issued in [start, end), bounds in UTC."""
    s = F.lit(start.replace(tzinfo=timezone.utc)).cast("timestamp")
    e = F.lit(end.replace(tzinfo=timezone.utc)).cast("timestamp")
    return log.where((F.col("issued_at") >= s) & (F.col("issued_at") < e))


def window_popularity(rows: DataFrame, log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Popularity counting only lines issued in [start, end)."""
    return W.popularity_scores(rows, W.valid_lines(issued_between(log, start, end)))


def selection_reasons(kept: DataFrame, log: DataFrame, top: int = 3, id_col: str = W.ID) -> DataFrame:
    """For each of the ``kept`` rows, the ``top`` matching texts that most ids ask: ``row_id, rank, canonical, queries``.

    Rows meet distinct texts, never single queries.  Texts without clauses are left out, since they return every row.
    """
    texts = W.valid_lines(log).where("signature <> ''").groupBy("canonical").agg(
        F.count_distinct("q_id").alias("queries"), F.any_value("clauses").alias("clauses"), F.any_value("signature").alias("signature")
    )
    texts = work_table(W.text_fingerprints(texts), "asked-texts")
    signatures = [r["signature"] for r in texts.select("signature").distinct().collect()]
    matched = W.row_fingerprints(kept, signatures, id_col).join(texts, ["h1", "h2"])
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy(F.desc("queries"), "canonical")).cast("int")
    return matched.withColumn("rank", rank).where(F.col("rank") <= top).select(id_col, "rank", "canonical", "queries")


def popularity_by_client(relation: DataFrame, log: DataFrame, id_col: str = ID) -> DataFrame:
    """``(id, client, pop)``: distinct query ids from each client that return the row; pairs without any are left out.

    A query id of one client counts as a query of its own, so alternatives that one client sent are ORed and those
    of two clients count for both.  Blocks of rows meet blocks of texts, and a text is looked up once for all its clients.
    """
    rows = W.distinct_rows(relation, id_col)
    client = client_of(F.col("source"))
    # A missing client has a mark of its own, since null keys never join.
    asked = F.struct(F.coalesce(client, F.lit("")).alias("client"), client.isNull().alias("unnamed"), "q_id")
    terms, many = W.query_terms(W.valid_lines(log.withColumn("q_id", asked)))
    who = ["client", "unnamed"]
    weights = terms.groupBy("clauses", "q_id.client", "q_id.unnamed").agg(F.sum("sign").alias("weight")).where("weight <> 0")
    weights = work_table(weights, "client-texts")
    clients = work_table(weights.select(*who).distinct().withColumn("owner", F.monotonically_increasing_id()), "clients")
    owned = weights.join(clients, who).select("clauses", "owner", "weight")
    found = matched_weights_by_owner(rows, owned, id_col, W.QUERYABLE).join(clients, "owner").select(id_col, *who, "pop")
    if not many.isEmpty():
        each = W.text_matches(rows, many, id_col, W.QUERYABLE).distinct()
        found = found.union(each.select(id_col, "q_id.client", "q_id.unnamed", F.lit(1).cast("long")))
        found = found.groupBy(id_col, *who).agg(F.sum("pop").alias("pop"))
    return found.select(id_col, F.when(~F.col("unnamed"), F.col("client")).alias("client"), "pop")
