"""Languages of web pages by fusing independent evidence.

Four witnesses speak for each page: the letters of its text, the language that its markup
declares, the suffix of its address, and what else its host publishes.  Text likelihoods
come from three-byte sequences of texts in known languages.  How far markup and suffixes
can be trusted is learned from all pages, by counting them against what the texts say.
Each host's mix of languages is smoothed toward its domain's, and each domain's toward
that of all pages, so that a host with few pages decides little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvalue.llm.storage import slices, written

#: Texts in known languages to learn from, those whose hashed id comes first: of all texts, and of each language at least.
SAMPLE_ROWS, SAMPLE_EACH = 20_000, 1_000
BINS = 1 << 16
#: Sequences overlap, so one counts for a third; texts beyond this many say no more.
OVERLAP, MOST_SEQUENCES = 3.0, 300
#: Pages that the wider level weighs as much as, for hosts, domains, markup and suffixes.
SMOOTHING = 10.0

#: Markup around the text.  A script or comment without an end reaches to the page's end, as in browsers, so that
#: every page is passed once, whatever it leaves open.
MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>|&\w+;", re.S | re.I)


def sequences(text: str) -> np.ndarray:
    """Hashed three-byte sequences of the letters of a text."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    raw = np.where((raw >= 97) & (raw <= 122) | (raw >= 128), raw, 32)
    return (raw[:-2] * 7919 + raw[1:-1] * 104729 + raw[2:] * 1299709 >> 3) % BINS if len(raw) > 2 else np.empty(0, np.uint32)


@dataclass
class TextModel:
    languages: list[str]
    weights: np.ndarray  # log-likelihood of each sequence by language

    def evidence(self, text: str) -> np.ndarray:
        """Log-likelihood of the text in each language, up to a constant."""
        found = sequences(text)
        if not len(found):
            return np.zeros(len(self.languages))
        return self.weights[found].mean(0) * min(len(found), MOST_SEQUENCES) / OVERLAP


def fit_texts(texts: DataFrame, most: int = SAMPLE_ROWS) -> TextModel:
    """Learn every language of ``doc_id, text, lang``; rows without text or language take no part."""
    known = texts.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = known.select("doc_id", "lang")
    each = ids.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= SAMPLE_EACH)
    chosen = written(ids.orderBy(*order).limit(most).union(each.drop("place")).distinct(), "language-sample")
    names = [r.lang for r in chosen.select("lang").distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for part in slices(batch, "text"):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    counts.setdefault(lang, np.zeros(BINS, np.int64))
                    counts[lang] += np.bincount(sequences(text), minlength=BINS)
        if counts:
            yield pa.RecordBatch.from_pydict({"lang": list(counts), "counts": [c.astype("<i8").tobytes() for c in counts.values()]})

    # Written first, so that only the reading of the sample, not the search for it, is left to a few tasks.
    sample = written(known.join(F.broadcast(chosen), ["doc_id", "lang"]), "language-texts").coalesce(16)
    totals = {name: np.full(BINS, 0.5) for name in sorted(names)}
    for row in sample.select("lang", "text").mapInArrow(run, "lang string, counts binary").toLocalIterator():
        totals[row.lang] += np.frombuffer(row.counts, "<i8")
    if not totals:
        return TextModel(["und"], np.zeros((BINS, 1), np.float32))
    weights = np.log(np.column_stack([c / c.sum() for c in totals.values()]))
    return TextModel(list(totals), (weights - weights.mean(1, keepdims=True)).astype(np.float32))


def _texts_judged(pages: DataFrame, model: TextModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [model.evidence(MARKUP.sub(" ", h or "")).tolist() for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(found, pa.list_(pa.float64()))], names=[*kept, "evidence"]
                )

    kept = ["page_id", "host", "domain", "suffix", "declared"]
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:\w+:)?(?://)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    ready = pages.select("page_id", host.alias("host"), declared.alias("declared"), "html").select(
        "page_id", "host", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix"), "declared", "html",
    )
    kind = ready.schema["page_id"].dataType.simpleString()
    return ready.mapInArrow(run, f"page_id {kind}, host string, domain string, suffix string, declared string, evidence array<double>")


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id, language, probability`` for every row of ``pages`` (``page_id, url, html``).

    Null addresses share one unnamed host, null pages have no text; such a page gets the likeliest language of
    what remains.  Other columns are left out.
    """
    size = len(model.languages)
    each = range(size)
    shares = [f"share_{i}" for i in each]

    def softmax(scores: str) -> Column:
        powers = f"transform({scores}, x -> exp(x - array_max({scores})))"
        return F.expr(f"transform({powers}, x -> x / aggregate({powers}, 0D, (a, b) -> a + b))")

    judged = written(_texts_judged(pages, model), "page-texts")
    judged = written(judged.withColumn("said", softmax("evidence")), "page-evidence")

    def summed(*keys: str) -> DataFrame:
        return judged.groupBy(*keys).agg(*[F.sum(F.col("said")[i]).alias(shares[i]) for i in each])

    total = summed().first()
    total = [(total[s] or 0.0) + 1 for s in shares]
    corpus = [t / sum(total) for t in total]

    def level(name: str, wider: list[Column] | list[float], table: DataFrame) -> DataFrame:
        """Shares of languages under each key, shrunk toward the wider level's."""
        n = sum((F.col(s) for s in shares), F.lit(0.0))
        mix = [(F.col(s) + SMOOTHING * w) / (F.col("pages") + SMOOTHING) for s, w in zip(shares, wider)]
        return table.withColumn("pages", n).select("*", F.array(*mix).alias(name)).drop("pages", *shares)

    def witness(key: str) -> DataFrame:
        """How much likelier each value of ``key`` is in each language than on average, as logarithms."""
        return level("mix", corpus, summed(key)).select(
            key, F.array(*[F.log(F.col("mix")[i] / corpus[i]) for i in each]).alias(f"from_{key}")
        )

    domains = level("domain_mix", corpus, summed("domain"))
    wider = [F.col("domain_mix")[i] for i in each]
    hosts = level("host_mix", wider, summed("domain", "host").join(domains, "domain")).select("host", "host_mix")
    fused = judged.join(hosts, "host").join(witness("declared"), "declared").join(witness("suffix"), "suffix")
    scores = [F.col("evidence")[i] + F.log(F.col("host_mix")[i]) + F.col("from_declared")[i] + F.col("from_suffix")[i] for i in each]
    fused = fused.select("page_id", F.array(*scores).alias("scores")).select("page_id", softmax("scores").alias("chances"))
    names = F.array(*map(F.lit, model.languages))
    best = F.array_max("chances")
    return fused.select("page_id", F.element_at(names, F.array_position("chances", best).cast("int")).alias("language"), best.alias("probability"))
