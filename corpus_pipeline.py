"""From raw documents to packed training sequences, in stages that are written and read again.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but the last keep the columns of
``documents``; what a stage rejects does not reach the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvalue.llm import near_duplicates, quality_model, quality_rules, queries, secrets
from rowvalue.llm.storage import written


def whole(docs: DataFrame) -> DataFrame:
    """Each document as one value under ``document``, beside the columns that operators read."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")


def kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps.  They pass through it in place of their ids, so no join has to find them."""
    judged = judge(whole(docs).withColumn("doc_id", F.col("document")).drop("document"))
    return judged.where("kept").select("doc_id.*")


def keyed(docs: DataFrame) -> DataFrame:
    """Whole documents with a ``doc_id`` that no two rows share: their own, or a written number if ids are missing or repeated."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return whole(docs)
    return written(whole(docs).withColumn("doc_id", F.monotonically_increasing_id()), "keyed-documents")


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, corrected by their site, judges poor."""
    model = queries.quality_model_for(spark, data_dir)
    return kept(docs, lambda rows: quality_model.judge(rows, model))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighted rules reject."""
    return kept(docs, quality_rules.judge)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; a missing id comes last."""
    rows = keyed(docs)
    groups = written(near_duplicates.near_duplicates(rows).select("doc_id", "component_id"), "near-copies")
    ids = rows.select("doc_id", F.col("document.doc_id").alias("own_id"))
    order = F.struct(F.col("own_id").isNull(), "own_id", "doc_id")
    first = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", order).alias("doc_id"))
    others = written(groups.join(first.select("doc_id"), "doc_id", "left_anti").select("doc_id"), "further-copies")
    sifted = near_duplicates.possibly_among(rows.select("doc_id", "document"), others)  # so that other texts need not move
    unique = sifted.where("maybe").join(others, "doc_id", "left_anti")
    return sifted.where("not maybe").unionByName(unique).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; no document goes."""
    cleaned = secrets.redact(keyed(docs))
    return cleaned.select([F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return queries.pieces(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
