"""The workload: parsing and validating the query log, and matching queries to rows.

Popularity of a row is the number of distinct query ids with a valid line whose
clauses all hold on the row.  Replaying every query as its own filter (one scan
of the relation per query) does not scale; this module instead turns the whole
log into one equi-join:

1. Each valid line becomes a canonical clause array; its *signature* is the
   sorted set of constrained columns, its *key* the values in that order.
2. To score rows or count a query's rows, blocks of rows meet blocks of weighted texts, and each row is
   looked up once per signature (see :mod:`rowvalue.operators.matching`).
3. Where the matches themselves are wanted, each row is exploded once per
   signature present in the workload (at most 2^columns of them, a bound fixed by
   the schema), and rows and query texts meet in one join on a 96-bit fingerprint
   of the clause set (see :func:`text_fingerprints`); a false match needs two
   independent hash collisions at once.

Counting distinct query ids per row is done without materialising the
(row, query id) pairs for the common case.  A query id with k distinct texts
matches a row when any of its texts does; by inclusion-exclusion that indicator
is a signed sum over the conjunctions of non-empty subsets of its texts, each of
which is again a conjunctive text.  So every query id with at most ``max_alternatives``
texts becomes a handful of signed weights on canonical texts, and popularity is
a weighted sum over the texts that match a row.  Ids with more alternatives fall
back to exact distinct counting of their (row, id) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvalue.functions import clauses as C
from rowvalue.operators.matching import matched_rows, matched_weights
from rowvalue.session import work_table
from rowvalue.sources.tables import FEATURES, ID

QUERYABLE = [ID] + FEATURES

# A query id with more alternative texts than this is counted by exact distinct
# (row, id) pairs instead of inclusion-exclusion, which needs 2^k - 1 terms.
MAX_ALTERNATIVES = 6

# The signature of a line with no clauses: it matches every row.
EMPTY_SIGNATURE = ""


def parse_lines(log: DataFrame, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Add ``valid``, ``reason``, ``token`` and ``clauses`` (null when invalid) to each log line."""
    toks = C.tokens(F.col("conds"))
    out = (
        log.withColumn("_toks", toks)
        .withColumn("_badarr", C.bad_tokens(F.col("_toks"), columns))
        .withColumn("_bad", C.first_bad(F.col("_badarr"), columns))
    )
    out = out.select(
        *log.columns,
        F.col("_bad").isNull().alias("valid"),
        F.col("_bad.reason").alias("reason"),
        F.col("_bad.token").alias("token"),
        F.when(F.col("_bad").isNull(), C.clause_array(F.col("_toks"))).alias("clauses"),
    )
    return out


def with_texts(parsed: DataFrame) -> DataFrame:
    """Add the canonical text and the signature of each valid line."""
    return parsed.withColumn("canonical", C.canonical_text(F.col("clauses"))).withColumn(
        "signature", C.signature(F.col("clauses"))
    )


def valid_lines(log: DataFrame, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Valid lines with their clauses, canonical text and signature."""
    return with_texts(parse_lines(log, columns).where("valid"))


def bad_lines(log: DataFrame, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Every line that cannot be evaluated, once per (q_id, conds, issued_at), with reason and token.

    A log without times of issue gives each line once per (q_id, conds).
    """
    parsed = parse_lines(log, columns).where(~F.col("valid"))
    key = [c for c in ("q_id", "conds", "issued_at") if c in log.columns]
    return parsed.select(*key, "reason", "token").dropDuplicates(key)


def _key_of(clauses: Column) -> Column:
    return F.transform(clauses, lambda c: c["value"])


def query_texts(valid: DataFrame) -> DataFrame:
    """Distinct (q_id, canonical text) pairs with the text's clauses, signature and key."""
    return (
        valid.select("q_id", "canonical", "clauses", "signature")
        .dropDuplicates(["q_id", "canonical"])
        .withColumn("key", _key_of(F.col("clauses")))
    )


def query_terms(valid: DataFrame, max_alternatives: int = MAX_ALTERNATIVES) -> tuple[DataFrame, DataFrame]:
    """Inclusion-exclusion terms per query id, and the ids left for exact counting.

    Returns ``(terms, fallback)``.  ``terms`` has ``q_id, clauses, sign``: for an id
    with a clause-free line, the single empty text with sign +1 (it matches every
    row); otherwise one term per non-empty subset of its distinct texts, with the
    merged clauses and sign (-1)^(|subset|+1), self-contradictory merges left out.
    A row matches the id exactly when the signed sum over the terms it matches
    is 1.  ``fallback`` has ``q_id, signature, clauses`` for ids with more than
    ``max_alternatives`` texts, whose 2^k terms would be too many.
    """
    # One shuffle serves the distinct texts of each id and their number.
    qt = valid.where(F.col("q_id").isNotNull()).select("q_id", "clauses").repartition("q_id").distinct()
    same_id = Window.partitionBy("q_id")
    qt = work_table(
        qt.withColumn("k", F.count("*").over(same_id))
        .withColumn("has_empty", F.max((F.size("clauses") == 0).cast("int")).over(same_id)),
        "query-texts",
    )

    # An id with a clause-free line matches every row; one text per id carries it.
    everything = qt.where((F.col("has_empty") == 1) & (F.size("clauses") == 0))
    single = qt.where((F.col("has_empty") == 0) & (F.col("k") == 1))
    simple = everything.unionByName(single).select("q_id", "clauses", F.lit(1).alias("sign"))

    # Ids with 2..max alternatives: expand the non-empty subsets of their texts.
    # The collected group is bounded by max_alternatives texts.
    few = (
        qt.where((F.col("has_empty") == 0) & (F.col("k") > 1) & (F.col("k") <= max_alternatives))
        .groupBy("q_id")
        .agg(F.array_sort(F.collect_list("clauses")).alias("texts"), F.first("k").alias("k"))
    )
    subsets = few.select(
        "q_id", "texts", F.explode(F.expr("sequence(1, shiftleft(1, k) - 1)")).alias("mask")
    ).select(
        "q_id",
        F.array_sort(
            F.array_distinct(F.flatten(F.expr("filter(texts, (t, i) -> shiftright(mask, i) % 2 = 1)")))
        ).alias("clauses"),
        F.when(F.bit_count("mask") % 2 == 1, F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
    )
    terms = simple.unionByName(subsets).where(~C.is_contradictory(F.col("clauses")))
    fallback = qt.where((F.col("has_empty") == 0) & (F.col("k") > max_alternatives)).select(
        "q_id", C.signature(F.col("clauses")).alias("signature"), "clauses"
    )
    return terms, fallback


def text_weights(valid: DataFrame, max_alternatives: int = MAX_ALTERNATIVES) -> tuple[DataFrame, DataFrame]:
    """Signed weights per canonical text, and the query ids left for exact counting.

    Returns ``(weights, fallback)``: ``weights`` has ``signature, clauses, weight``
    with non-zero weights only; ``fallback`` has ``signature, clauses, q_id`` for the
    ids with more than ``max_alternatives`` texts.  The popularity of a row is the
    sum of the weights of the texts it matches plus the number of distinct
    fallback ids among its matches.
    """
    terms, fallback = query_terms(valid, max_alternatives)
    weights = (
        terms.groupBy("clauses")
        .agg(F.sum("sign").cast("long").alias("weight"))
        .where(F.col("weight") != 0)
        .select(C.signature(F.col("clauses")).alias("signature"), "clauses", "weight")
    )
    return weights, fallback


def distinct_rows(relation: DataFrame, id_col: str = ID) -> DataFrame:
    """One row per id; the relation may deliver a row more than once (identical copies).

    The number of partitions is set, so that adaptive execution does not merge the small rows into few tasks
    just before each of them is multiplied by the signatures.
    """
    partitions = int(relation.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return relation.where(F.col(id_col).isNotNull()).repartition(partitions, id_col).dropDuplicates([id_col])


def _signatures(texts: DataFrame) -> list[str]:
    """Distinct signatures of a text table, bounded by the power set of the queryable columns."""
    return sorted(r["signature"] for r in texts.select("signature").distinct().collect())


def text_fingerprints(texts: DataFrame) -> DataFrame:
    """Replace ``clauses`` of a text table by its 96-bit join fingerprint ``h1, h2``.

    The fingerprint of a clause set is the XOR over its clauses of two hashes of (name, value), with the exact
    integer beside the number where the clause names the row id.  A row's fingerprint for a signature XORs the
    same hashes of its own values, so one hash per column and row serves every signature.  Names within a clause
    set are distinct, so no term cancels; a false match needs two independent hash collisions at once.
    """
    h1 = F.aggregate(
        F.transform("clauses", lambda c: F.xxhash64(c["name"], c["value"], c["exact"])), F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    h2 = F.aggregate(
        F.transform("clauses", lambda c: F.hash(c["name"], c["value"], c["exact"])), F.lit(0),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    rest = [c for c in texts.columns if c not in ("clauses",)]
    return texts.select(*rest, h1.alias("h1"), h2.alias("h2"))


def row_fingerprints(
    rows: DataFrame, signatures: Sequence[str], id_col: str = ID, columns: Sequence[str] = QUERYABLE, keep: Sequence[str] = ()
) -> DataFrame:
    """``(id, *keep, h1, h2)`` for every row and signature with clauses.

    A signature is a bit mask over the columns: each row is exploded once per mask, and the hashes whose bits are
    set are XORed.  A row with a null in one of them gets no entry, since null equals nothing.  The queries of one log
    can name up to 63 columns.
    """
    by_lower = {c.lower(): c for c in columns}
    used = sorted({n for sig in signatures for n in sig.split(",") if n})
    masks = [sum(1 << used.index(n) for n in sig.split(",")) for sig in signatures if sig]

    def parts(n: str) -> list[Column]:
        value = F.col(by_lower[n])
        exact = [value.cast("long")] if by_lower[n] == id_col else []
        return [F.lit(n), value.cast("double") + F.lit(0.0), *exact]

    bits = [F.lit(1 << i).cast("long") for i in range(len(used))]
    none = F.lit(0).cast("long")
    absent = sum((F.when(F.col(by_lower[n]).isNull(), bit).otherwise(none) for n, bit in zip(used, bits)), none)
    hashed = rows.select(
        F.col(id_col), *keep, absent.alias("_absent"),
        *[F.xxhash64(*parts(n)).alias(f"_a_{i}") for i, n in enumerate(used)],
        *[F.hash(*parts(n)).alias(f"_b_{i}") for i, n in enumerate(used)],
        F.explode(F.array(*map(F.lit, masks)).cast("array<long>")).alias("_mask"),
    ).where(F.col("_mask").bitwiseAND(F.col("_absent")) == 0)

    def combined(prefix: str, zero: Column) -> Column:
        out = zero
        for i in range(len(used)):
            out = out.bitwiseXOR(F.when(F.col("_mask").bitwiseAND(bits[i]) != 0, F.col(f"{prefix}{i}")).otherwise(zero))
        return out

    return hashed.select(
        id_col, *keep, combined("_a_", F.lit(0).cast("long")).alias("h1"), combined("_b_", F.lit(0)).alias("h2")
    )


def popularity_scores(
    rows: DataFrame,
    valid: DataFrame,
    id_col: str = ID,
    columns: Sequence[str] = QUERYABLE,
    max_alternatives: int = MAX_ALTERNATIVES,
) -> DataFrame:
    """``(id, pop)`` for every row of ``rows`` (one per id), 0 for rows no query returns."""
    weights, fallback = text_weights(valid, max_alternatives)
    return _summed(rows, weights, {1: fallback}, id_col, columns)


def popularity_change(
    rows: DataFrame, before: DataFrame, after: DataFrame, id_col: str = ID, columns: Sequence[str] = QUERYABLE
) -> DataFrame:
    """``(id, pop)``: how much popularity grows when the valid lines ``before`` become ``after``.

    Only ids whose lines differ need to be given.  What both have in common cancels before any row is matched.
    """
    old, old_many = text_weights(before)
    new, new_many = text_weights(after)
    both = new.unionByName(old.withColumn("weight", -F.col("weight")))
    changed = both.groupBy("signature", "clauses").agg(F.sum("weight").alias("weight")).where("weight <> 0")
    return _summed(rows, changed, {1: new_many, -1: old_many}, id_col, columns)


def _summed(rows: DataFrame, weights: DataFrame, many: dict[int, DataFrame], id_col: str, columns: Sequence[str]) -> DataFrame:
    """``(id, pop)``: the weights of the texts that a row matches, and its signed number of ids that are counted apart."""
    weights = work_table(weights, "text-weights")
    # Texts without clauses return every row: their weight is one number for all.
    everywhere = weights.where("signature = ''").agg(F.sum("weight")).first()[0] or 0
    pop = matched_weights(rows, weights.where("signature <> ''"), id_col, columns).withColumnRenamed("pop", "_weight")
    total = F.col("_weight") + F.lit(everywhere)
    for sign, fallback in many.items():
        if not fallback.isEmpty():
            ids = text_matches(rows, fallback, id_col, columns).groupBy(id_col).agg(F.count_distinct("q_id").alias(f"_ids{sign}"))
            pop, total = pop.join(ids, id_col, "left"), total + sign * F.coalesce(F.col(f"_ids{sign}"), F.lit(0))
    return pop.select(id_col, total.cast("long").alias("pop"))


def text_matches(rows: DataFrame, texts: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``(id, q_id)`` for every text (``signature, clauses, q_id``) with clauses that a row matches, repeats included."""
    keyed = text_fingerprints(texts).where("signature <> ''").drop("signature")
    return row_fingerprints(rows, _signatures(texts), id_col, columns).join(keyed, ["h1", "h2"]).select(id_col, "q_id")


def popularity(relation: DataFrame, log: DataFrame, id_col: str = ID, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Popularity of every distinct row of ``relation`` under the query ``log``."""
    rows = distinct_rows(relation, id_col)
    return popularity_scores(rows, valid_lines(log, columns), id_col, columns)


def scored(relation: DataFrame, log: DataFrame, id_col: str = ID, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Distinct rows with all their columns and ``pop``."""
    rows = distinct_rows(relation, id_col)
    pop = popularity_scores(rows, valid_lines(log, columns), id_col, columns)
    return rows.join(pop, id_col)


def hits_of(rows: DataFrame, valid: DataFrame, id_col: str = ID, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Distinct ``(id, q_id)`` pairs between distinct ``rows`` and parsed valid lines."""
    texts = query_texts(valid).select("signature", "clauses", "q_id").persist(StorageLevel.MEMORY_AND_DISK)
    # Texts without clauses return every row by definition.
    everywhere = texts.where("signature = ''").select("q_id").distinct()
    matched = text_matches(rows, texts, id_col, columns).distinct()
    if everywhere.isEmpty():
        return matched
    return matched.join(everywhere, "q_id", "left_anti").select(id_col, "q_id").unionByName(
        rows.select(id_col).crossJoin(everywhere)  # each of these pairs is a row of the result
    )


def hits(relation: DataFrame, log: DataFrame, id_col: str = ID, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Distinct ``(id, q_id)`` pairs where some valid line of ``q_id`` returns the row."""
    return hits_of(distinct_rows(relation, id_col), valid_lines(log, columns), id_col, columns)


def answer(relation: DataFrame, conds: str, id_col: str = ID, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Rows of the relation on which every clause of one query text holds.

    The text is parsed with the same rules as the log; an unknown column or a
    non-numeric value raises an error naming the token.
    """
    spark = relation.sparkSession
    one = spark.createDataFrame([(conds,)], "conds string")
    parsed = parse_lines(one, columns).first()
    if not parsed["valid"]:
        raise ValueError(f"{parsed['reason']}: {parsed['token']!r}")
    by_lower = {c.lower(): c for c in columns}
    cond = F.lit(True)
    for clause in parsed["clauses"]:
        column = F.col(by_lower[clause["name"]])
        if by_lower[clause["name"]] == id_col:  # ids are compared as integers; a fraction equals none
            cond = cond & (column == F.lit(clause["exact"]).cast("long"))
        else:
            cond = cond & (column == F.lit(clause["value"]))
    return distinct_rows(relation.where(cond), id_col)  # copies are identical, so the filter can come first


def text_match_counts(rows: DataFrame, texts: DataFrame, id_col: str = ID, columns: Sequence[str] = QUERYABLE) -> DataFrame:
    """Add ``matched``, the number of rows each text (``signature, clauses``) returns.

    Each distinct text is counted once, over blocks of rows, and the matching rows are never listed.
    """
    keyed = work_table(text_fingerprints(texts.withColumn("_clauses", F.col("clauses"))), "counted-texts")
    distinct = keyed.where(F.col("signature") != EMPTY_SIGNATURE).groupBy("h1", "h2").agg(F.any_value("_clauses").alias("clauses"))
    distinct = work_table(distinct.withColumn("number", F.monotonically_increasing_id()), "distinct-texts")
    counts = distinct.join(matched_rows(rows, distinct.select("clauses", "number"), id_col, columns), "number").select("h1", "h2", "rows")
    found = F.when(F.col("signature") == EMPTY_SIGNATURE, F.lit(rows.count())).otherwise(F.coalesce("rows", F.lit(0)))
    return keyed.join(counts, ["h1", "h2"], "left").withColumn("matched", found.cast("long")).drop("h1", "h2", "rows", "_clauses")


def query_match_counts(
    rows: DataFrame, valid: DataFrame, id_col: str = ID, columns: Sequence[str] = QUERYABLE
) -> DataFrame:
    """``(q_id, matched)``: distinct rows returned by any valid line of each query id.

    The union over an id's alternatives is counted by inclusion-exclusion over
    text match counts; ids with many alternatives count their distinct hits.
    """
    terms, fallback = query_terms(valid)
    terms = terms.withColumn("signature", C.signature(F.col("clauses")))
    counted = text_match_counts(rows, terms, id_col, columns)
    by_terms = counted.groupBy("q_id").agg(F.sum(F.col("sign") * F.col("matched")).cast("long").alias("matched"))
    if not fallback.isEmpty():
        found = text_matches(rows, fallback, id_col, columns).distinct().groupBy("q_id").agg(F.count("*").alias("matched"))
        many = fallback.select("q_id").distinct().join(found, "q_id", "left")
        by_terms = by_terms.unionByName(many.select("q_id", F.coalesce("matched", F.lit(0)).cast("long").alias("matched")))
    return by_terms
