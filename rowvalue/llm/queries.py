"""The package's operators applied to whole tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvalue.llm import (
    bpe, language, merkle, near_duplicates, packing, periodic_runs, quality_model, quality_rules,
    secrets, token_counts, toxicity, vector_search,
)
from rowvalue.sources.tables import table_path


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with texts of known language from the documents to learn from."""
    model = language.fit_texts(read(spark, data_dir, "documents"))
    return language.identify(read(spark, data_dir, "pages"), model)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    return pieces(read(spark, data_dir, "documents"))


def pieces(docs: DataFrame) -> DataFrame:
    placed = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return placed.select(
        "doc_id", "start", "length", F.crc32("packed_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the weighted rules keep it."""
    judged = quality_rules.judge(read(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def quality_model_for(spark: SparkSession, data_dir: str):
    return quality_model.fit_on(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posterior quality of every document from its text, its site and its section."""
    return quality_model.judge(read(spark, data_dir, "documents"), quality_model_for(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out from learning, to measure it by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_on(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret with its place, a digest instead of its value, and the forest's verdict."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "start", F.length("value").cast("long").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "probability", "is_secret",
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded text."""
    docs = read(spark, data_dir, "documents")
    coded = bpe.encode_documents(docs, tokenizer_path("word_bpe_49k.json"), decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = read(spark, data_dir, "documents")
    counted = token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every document, its longest run, and digests of all runs and of the text said once."""
    found = periodic_runs.periodic_runs(docs)
    rank = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("words")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = found.withColumn("longest", F.array_min(rank)).withColumn("lines", F.transform(lines, lambda x: F.concat(x, F.lit("\n"))))
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", F.col("longest.words").alias("length"), "longest.period",
        F.expr("1000 * longest.words div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def proof_digests(docs: DataFrame, received_text: str) -> DataFrame:
    """Every document's place in the manifest, with a digest of its proof, and whether the text as received still fits."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    proved = merkle.prove_rows(docs, fields, "source", "doc_id", {"text": received_text})
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", "verified"
    )
