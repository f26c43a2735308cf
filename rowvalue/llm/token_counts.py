"""Token counts of whole texts from a cache keyed by content and tokenizer digests.

Counting tokens is the costly step, and corpora repeat: the same text comes back
within a crawl, between crawls and after each change of a pipeline.  Texts are
therefore looked up by digest in a stored table, only distinct texts that it lacks
are encoded, and their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvalue.llm.storage import new_folder, read_definition, slices, written

#: Most chunks whose count a worker process remembers, and the characters of the longest.
MEMO_CHUNKS, MEMO_LENGTH = 1_000_000, 48
COUNTS = "digest binary, n_tokens long"


class TokenCounter(dict):
    """Counts a text's tokens as the library does, with counts remembered by blank-led chunk.

    A byte-level tokenizer starts a new word at a blank between two other characters, so the chunks
    between such blanks can be counted apart.  Tokenizers that work otherwise get whole texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        whole_words = not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        self.by_chunk = spec["normalizer"] is None and whole_words and (split.get("type"), split.get("add_prefix_space"), split.get("use_regex")) == ("ByteLevel", False, True)

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, chunk: str) -> int:
        count = self.encoded(" " + chunk)
        if len(self) < MEMO_CHUNKS and len(chunk) <= MEMO_LENGTH:
            self[chunk] = count
        return count

    def count(self, text: str) -> int:
        if not self.by_chunk:
            return self.encoded(text)
        if re.search(r"\s ", text):  # runs of white space stay within a chunk
            first, *rest = re.split(r"(?<=\S)(?= \S)", text)
            return self.encoded(first) + sum(self[chunk[1:]] for chunk in rest)
        first, *rest = text.split(" ")
        return (self.encoded(first) if first else 0) + sum(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def counter_for(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def tokenizer_version(definition: str) -> str:
    """Digest of everything that decides a count: the tokenizer file and the library's version."""
    return hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()


def _encode(texts: DataFrame, definition: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(definition)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = [counter.count(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"digest": part.column("digest"), "n_tokens": pa.array(counts, pa.int64())})

    return texts.select("digest", "text").mapInArrow(run, COUNTS)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str | None = None) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id, text``): ``doc_id, n_bytes, n_tokens``.

    ``cache_dir`` names the folder that keeps counts between runs; without it the counts of this run
    go to a fresh folder.  The tokenizer's digest is part of the path, so a new version starts anew.
    Special strings inside texts are the library's special tokens.  A null text counts as empty.  One row
    comes out for each row that goes in; other columns are left out.
    """
    spark, definition = docs.sparkSession, read_definition(tokenizer_file)
    store = os.path.join(cache_dir or new_folder(spark, "token-counts"), tokenizer_version(definition))
    content = F.coalesce(docs["text"], F.lit(""))
    source = docs.select("doc_id", content.alias("text"), F.unhex(F.sha2(content, 256)).alias("digest"))
    keys = written(source.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    keys.where("false").selectExpr("digest", "n_bytes as n_tokens").write.mode("append").parquet(store)
    known = spark.read.schema(COUNTS).parquet(store)
    chosen = keys.groupBy("digest").agg(F.min("doc_id").alias("chosen_id")).join(known, "digest", "left_anti")
    missing = source.join(
        chosen.withColumnRenamed("digest", "chosen_digest").hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("digest") == F.col("chosen_digest")),
    )
    _encode(missing, definition).write.mode("append").parquet(store)

    counts = spark.read.schema(COUNTS).parquet(store).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest", "left").select("doc_id", "n_bytes", "n_tokens")
