"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its lower-cased words and of the stems of longer ones, hashed.  Besides a weight, every term has a
short vector, and each pair of terms in a text adds the product of their vectors.  The
model so learns combinations, such as an insult beside the mention of a group, that
are worse than the sum of their words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowvalue.llm.labelled import SAMPLE_ROWS, labelled_sample
from rowvalue.llm.storage import slices

#: Terms the model keeps: those whose presence tells most about the label in the sample.
MODEL_TERMS = 2048
#: Documents of the sample that must hold a term.
LEAST_DOCUMENTS = 4
#: Letters of a word's stem, so that rare forms of one word count together.
STEM = 6
FACTORS = 6
BATCH = 256
#: Mini-batches to learn from at least, and passes over the sample at least.
STEPS, PASSES = 1000, 12

NOT_LETTERS = str.maketrans(dict.fromkeys(string.punctuation + string.digits, " "))


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's words and stems, without case, digits and punctuation."""
    words = set((text or "").lower().translate(NOT_LETTERS).split())
    stems = {word[:STEM] + "*" for word in words if len(word) > STEM}
    terms = "\n".join([*words, *stems]).encode("utf-8", "replace").split()
    return np.unique(np.fromiter(map(crc32, terms), np.uint32, len(terms)))


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row per term

    def score(self, hashes: np.ndarray) -> float:
        """Probability of the label for a text with these terms; terms the model lacks count nothing."""
        at = np.searchsorted(self.terms, hashes)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == hashes] if len(self.terms) else at[:0]
        vectors = self.factors[at]
        pairs = 0.5 * float((vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum())
        return float(sigmoid(self.bias + self.weights[at].sum() + pairs))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_terms(texts: list[np.ndarray], labels: np.ndarray, most: int = MODEL_TERMS) -> np.ndarray:
    """The terms with the highest chi-squared statistic between presence and label, as sorted hashes."""
    if not texts:
        return np.empty(0, np.uint32)
    terms, where, seen = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    owner = np.repeat(labels, [len(t) for t in texts])
    positive = np.bincount(where, weights=owner, minlength=len(terms))
    expected = seen * labels.mean()
    spread = expected * (1 - labels.mean()) * (1 - seen / len(texts)) + 1e-9
    chi = np.where(seen >= LEAST_DOCUMENTS, (positive - expected) ** 2 / spread, -1)
    best = np.argsort(-chi, kind="stable")[:most]
    return np.sort(terms[best[chi[best] >= 0]])


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batches with per-parameter step sizes; without both labels, the score is the share of ones."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    terms = telling_terms(texts, labels) if 0 < labels.sum() < len(labels) else np.empty(0, np.uint32)
    rng = np.random.default_rng(seed)
    weights, factors = np.zeros(len(terms)), rng.normal(0, 0.02, (len(terms), FACTORS))
    if not len(terms):
        return FactorizationMachine(terms, bias, weights, factors)
    rows = [np.searchsorted(terms, t[np.isin(t, terms, assume_unique=True)]) for t in texts]
    weight = max(1.0, (len(labels) / labels.sum() - 1) ** 0.5)  # of a rare positive label
    seen_w, seen_v, seen_b = np.full(len(terms), 1e-6), np.full(factors.shape, 1e-6), 1e-6
    for _ in range(max(PASSES, -(-STEPS * BATCH // len(rows)))):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            x = np.zeros((len(batch), len(terms)), np.float32)
            for i, row in enumerate(batch):
                x[i, rows[row]] = 1
            sums = x @ factors
            raw = bias + x @ weights + 0.5 * (sums**2 - x @ factors**2).sum(1)
            error = (sigmoid(raw) - labels[batch]) * np.where(labels[batch] > 0, weight, 1) / len(batch)
            count = x.T @ error
            grad_w = count + 1e-5 * weights
            grad_v = x.T @ (error[:, None] * sums) - count[:, None] * factors + 1e-4 * factors
            seen_w, seen_v, seen_b = seen_w + grad_w**2, seen_v + grad_v**2, seen_b + error.sum() ** 2
            weights -= 0.3 * grad_w / np.sqrt(seen_w)
            factors -= 0.02 * grad_v / np.sqrt(seen_v)
            bias -= 0.1 * error.sum() / np.sqrt(seen_b)
    return FactorizationMachine(terms, float(bias), weights, factors)


def fit_on(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``most`` labelled documents; their terms are hashed on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                terms = [hashed_terms(t).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "terms": pa.array(terms, pa.binary())})

    sample = labelled_sample(docs, labels, label, most).select("label", "text")
    rows = sorted((r.terms, r.label) for r in sample.mapInArrow(run, "label int, terms binary").collect())
    return fit([np.frombuffer(t, np.uint32) for t, _ in rows], np.array([y for _, y in rows], float))


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score``: the model's probability for every whole text, a null text counting as empty.

    One row comes out for each row that goes in; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = [model.score(hashed_terms(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(scores, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
