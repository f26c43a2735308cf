"""Languages that few of the known texts have."""

from __future__ import annotations

import time

import numpy as np

from rowvalue.llm import language


def test_rare_languages_are_learned(spark):
    # Made-up languages, each with words of its own; all but the first have two texts.
    rng = np.random.default_rng(3)
    names = [f"{a}{b}" for a in "abcdefg" for b in "klmnopqrst"]
    words = {n: ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(12)] for n in names}
    known = [(n, " ".join(rng.choice(words[n], 60))) for n in names for _ in range(200 if n == names[0] else 2)]
    texts = spark.createDataFrame([(i, t, n) for i, (n, t) in enumerate(known)], "doc_id long, text string, lang string")
    model = language.fit_texts(texts, most=50)
    assert model.languages == names
    pages = [(i, f"https://{n}.example/", f"<html lang={n}><p>{' '.join(words[n])}</p></html>") for i, n in enumerate(names)]
    found = language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()
    assert {r.page_id: r.language for r in found} == dict(enumerate(names))


def test_markup_left_open_takes_one_pass():
    # Made-up pages that open a million tags, comments or scripts and close none.
    for start in ("<", "<!--", "<script ", "<html ", "&a"):
        began = time.process_time()
        language.MARKUP.sub(" ", start * 1_000_000)
        assert time.process_time() - began < 20, start
    page = "<p class=x>one<!-- two --> three<script>four</script > five &amp; 1 < 2 <b>six</b>"
    assert language.MARKUP.sub(" ", page).split() == ["one", "three", "five", "1", "<", "2", "six"]
