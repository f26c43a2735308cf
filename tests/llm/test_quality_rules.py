"""Repeated windows when hashes of different windows are equal."""

from __future__ import annotations

import pytest

from rowvalue.llm import quality_rules
from tests.llm.test_classifiers import measures


@pytest.mark.parametrize("values", [1, 3])
def test_equal_hashes_are_no_repeats(spark, monkeypatch, values):
    monkeypatch.setattr(quality_rules, "WINDOW_HASH", f"pmod({quality_rules.WINDOW_HASH}, {values})")
    texts = ["a b c d e f g h", "a b c x y a b c z", "a b c d a b c d e f g d e f", "x x x x", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.measured(docs).collect()}
    assert got == {i: measures(t)[4] for i, t in enumerate(texts)}
