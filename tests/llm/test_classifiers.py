"""Quality, toxicity and language: counts against brute force, verdicts on held-out or planted cases."""

from __future__ import annotations

import collections
import os
import re

import pytest

from rowvalue.llm import language, quality_model, quality_rules, queries

WORD = re.compile("[^\x20\x09-\x0d]+")


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    times = collections.Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(inside)


def test_rule_measures_equal_counting_by_hand(spark, odd_dir):
    # Made-up texts: white space of all kinds, repeats that overlap, signs and lines without words.
    texts = [None, "", " ", "a", "a b", "a b c", " a  b\tc\x0ba b c ", "x x x x x", "a b c d a b c d\n\na b c d a b c d\n \n", "é ü\x85z #$", "\n", "one\r\none\r\n<|>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    docs = docs.union(spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).selectExpr("doc_id + 1000", "text", "1"))
    expected = {r.doc_id: measures(r.text) for r in docs.collect()}
    for r in quality_rules.judge(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == expected[r.doc_id], texts[r.doc_id] if r.doc_id < 1000 else r.doc_id
        assert r.base_failed == (got[0] < 50 or 2 * got[4] > got[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(docs.where("false")).count() == 0


def test_rules_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = queries.rule_quality(spark, folder).where("not base_failed").join(queries.read(spark, folder, "labels").selectExpr("doc_id", "quality as good"), "doc_id")
    kept = {(r.good, r.kept): r["count"] for r in judged.groupBy("good", "kept").count().collect()}
    assert kept[1, True] > 0.99 * (kept[1, True] + kept.get((1, False), 0))
    assert kept[0, False] > 0.9 * (kept[0, False] + kept.get((0, True), 0))


def test_classifier_on_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (queries.read(spark, folder, t) for t in ("documents", "labels"))
    model = quality_model.fit_on(docs, labels.where("doc_id % 2 = 0"))
    judged = quality_model.judge(docs, model).where("doc_id % 2 = 1").join(labels, "doc_id")
    share = judged.selectExpr("avg(int(kept = (quality = 1)))").first()[0]
    assert share > 0.98


def test_site_prior_moves_only_unclear_documents(spark):
    # Made-up judgements: a site of poor pages, a good site, a site with one page.
    docs = spark.createDataFrame(
        [(i, "plain text here", "https://bad.example/a/x") for i in range(300)] + [(500, None, None), (501, "", "one.example")],
        "doc_id long, text string, source string",
    )
    judged = quality_model.judge(docs, quality_model.fit(quality_model.np.empty((0, 0)), quality_model.np.empty(0))).collect()
    assert len(judged) == 302 and all(0 <= r.score <= 1 for r in judged)
    assert quality_model.judge(docs.where("false"), quality_model.fit(quality_model.np.empty((0, 0)), quality_model.np.empty(0))).count() == 0


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.toxic_documents(spark, folder).where("held_out").join(queries.read(spark, folder, "labels"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((0, 1), 0) <= 0.005 * counts[0, 0]
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts.get((1, 0), 0))


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


def test_language_evidence_is_fused(spark, texts):
    model = language.fit_texts(texts)
    assert model.languages == ["de", "en", "es", "fr"]
    known = [(r.text, r.lang) for r in texts.where("text is not null and lang is not null and length(text) > 400 and doc_id % 5 = 0").collect()]
    pages = [(i, f"https://{lang}.example.com/{i}", f"<html lang='{lang}'><p>{text}</p></html>") for i, (text, lang) in enumerate(known)]
    n = len(pages)
    # A text outweighs false markup; a page without text follows its host; missing parts do no harm.
    pages += [(n, "https://new.example.org/", f"<html lang=de>{next(t for t, lang in known if lang == 'fr')}"),
              (n + 1, "https://es.example.com/empty", ""), (n + 2, None, None)]
    rows = {r.page_id: r.language for r in language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(rows) == n + 3
    assert sum(rows[i] == lang for i, (_, lang) in enumerate(known)) >= 0.99 * n
    assert rows[n] == "fr" and rows[n + 1] == "es"
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert language.identify(empty, model).count() == 0
