"""Document quality: a text classifier corrected by what its site usually publishes.

A logistic model judges each text by its make-up: shares of letters, capitals, digits
and signs, and how much its words repeat.  The judgements of all documents are summed
by site and by section of a site.  Each section's share of good documents is shrunk
toward its site's, and each site's toward the corpus's, the more the fewer documents
it has.  The text's own evidence is then combined with that prior.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvalue.llm.labelled import SAMPLE_ROWS, labelled_sample
from rowvalue.llm.storage import slices, written

#: Documents that the prior of a site or section weighs as much as.
PRIOR_DOCUMENTS = 50.0
#: Part of a section's log-odds, against the corpus's, that counts for its documents.
SITE_WEIGHT = 0.5

SIGNS = np.frombuffer(string.punctuation.encode(), np.uint8)


def make_up(text: str | None) -> np.ndarray:
    """Features of a whole text; an empty one has zeros."""
    words = (text or "").split()
    if not words:
        return np.zeros(len(SIGNS) + 9)
    bytes_ = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters = bytes_[97:123].sum() + bytes_[65:91].sum() + bytes_[195:].sum()
    pairs = set(zip(words, words[1:]))
    shares = np.array([
        bytes_[65:91].sum() / max(letters, 1), bytes_[48:58].sum() / bytes_.sum(), letters / bytes_.sum(),
        len(set(words)) / len(words), len(pairs) / max(len(words) - 1, 1),
    ])
    lines = [line for line in text.split("\n") if line.strip()]
    return np.concatenate([
        np.log1p(200 * bytes_[SIGNS] / bytes_.sum()), shares,
        [1.0, np.log(len(words)), 1 - len(set(lines)) / max(len(lines), 1), bytes_.sum() / len(words) / 10],
    ])


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, scales and weights (the last is the constant) of a ridge-penalised logistic regression."""
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        width = len(SIGNS) + 9
        return np.zeros(width), np.ones(width), np.append(np.zeros(width), np.log(share / (1 - share)))
    mean, scale = features.mean(0), features.std(0) + 1e-3
    x = np.column_stack([np.clip((features - mean) / scale, -8, 8), np.ones(len(labels))])
    weights, penalty = np.zeros(x.shape[1]), np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-6))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return mean, scale, weights


def fit_on(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit on at most ``most`` labelled documents (``labels``: ``doc_id, quality``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [make_up(t).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "features": pa.array(found, pa.binary())})

    sample = labelled_sample(docs, labels, "quality", most).select("label", "text")
    rows = sorted((r.features, r.label) for r in sample.mapInArrow(run, "label int, features binary").collect())
    features = np.array([np.frombuffer(f) for f, _ in rows]).reshape(len(rows), len(SIGNS) + 9)
    return fit(features, np.array([y for _, y in rows], float))


def text_evidence(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, source, evidence``: log-odds of good quality from the text alone."""
    mean, scale, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = np.array([make_up(t) for t in part.column("text").to_pylist()])
                odds = np.clip((x - mean) / scale, -8, 8) @ weights[:-1] + weights[-1]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), "source": part.column("source"), "evidence": pa.array(odds)}
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "text").mapInArrow(run, f"doc_id {kind}, source string, evidence double")


def judge(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray], least: float = 0.5) -> DataFrame:
    """``doc_id, evidence, site_share, score, kept`` for every row of ``docs`` (``doc_id, text, source``).

    ``source`` is an address or a site's name: the part before the first slash, without scheme, is the site and
    the next part its section.  A null source is a site of its own.  ``score`` is the posterior probability of
    good quality, ``kept`` says whether it reaches ``least``.  A null or empty text is judged like a blank page.
    """
    address = F.regexp_replace(F.coalesce("source", F.lit("")), r"^\w+://", "")
    judged = written(
        text_evidence(docs, model).select(
            "doc_id", "evidence",
            F.lower(F.substring_index(address, "/", 1)).alias("site"),
            F.regexp_extract(address, r"^[^/]*/([^/?#]+)/", 1).alias("section"),
        ),
        "quality-evidence",
    )
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    corpus = sites.agg(((F.sum("site_good") + 1) / (F.sum("site_n") + 2)).alias("corpus_share")).first()[0] or 0.5

    prior = F.lit(PRIOR_DOCUMENTS)
    site_share = (F.col("site_good") + prior * corpus) / (F.col("site_n") + prior)
    # Written, so that Spark knows the table's size and sends it to the documents if it is small.
    shares = written(
        sections.join(sites, "site").select(
            "site", "section", ((F.col("good") + prior * site_share) / (F.col("n") + prior)).alias("site_share")
        ),
        "site-shares",
    )
    def log_odds(share):
        return F.log(share / (1 - share))

    shift = SITE_WEIGHT * (log_odds(F.col("site_share")) - log_odds(F.lit(corpus)))
    score = 1 / (1 + F.exp(-(F.col("evidence") + shift)))
    return judged.join(shares, ["site", "section"]).select(
        "doc_id", "evidence", "site_share", score.alias("score"), (score >= least).alias("kept")
    )
