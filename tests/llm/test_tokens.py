"""Encoding, packing and token counts against the tokenizer library and exact round trips."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowvalue.llm import bpe, packing, token_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: odd white space, letters outside Latin, special strings, long words, empty and missing texts.
TEXTS = [
    None, "", " ", "  ", "a", "The the THE", "don't we'll 's 'S", "a  b   c\n\n d \n e\t f ", " lead", "trail ",
    "x<|endoftext|>y <|startoftext|> <|endoftext", "Ünï ΣΑΣ İx ﬁ 3½ 12", "日本語 テスト", " ̈a ä", "$$%%a--b",
    "qxzj" * 700, "é" * 3000, "word " * 5000, "a  b   c\n\n d \n e\t f ", "x\x1c y\x85 z   w",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, ids string")


def test_ids_and_decoded_text_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = bpe.encode_documents(docs, WORDS, decode=True).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, TEXTS[row.doc_id]
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    again = {r.doc_id: r.text for r in bpe.decode_documents(bpe.encode_documents(docs, WORDS), WORDS).collect()}
    assert again == {r.doc_id: r.decoded for r in rows}


def test_words_are_cut_only_where_no_token_joins():
    encoder = bpe.encoder_for(bpe.read_definition(WORDS))
    parts = encoder.fragments("qxzjqxzj")
    assert "".join(parts) == "qxzjqxzj" and len(parts) > 1
    assert encoder.fragments("the") == ["the"]


def test_every_character_is_normalised_as_the_library_does():
    tokenizer, encoder = Tokenizer.from_file(WORDS), bpe.encoder_for(bpe.read_definition(WORDS))
    for code in range(1, 0x2FF):
        text = f"a{chr(code)}b{chr(code)}"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, code


def test_filling_equals_trying_every_subset():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 40, 9).tolist()
        counts = {n: lengths.count(n) for n in set(lengths)}
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        used = packing.best_filling(counts, 61)
        assert all(used[n] <= counts[n] for n in used)
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= 61)


def check_packing(rows, expected: dict, window: int) -> int:
    """Every id lies in one piece, sequences have no gap; returns the padding."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length * 4 == len(r.packed_ids) and r.doc_tokens == len(expected[r.doc_id])
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in expected.items():
        parts = sorted(documents[doc_id], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.packed_ids for r in parts), "<u4").tolist() == ids
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist()
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
        padding += window - end if end & (end - 1) else 0
    return padding


def test_packing_places_every_id_once_without_padding(docs):
    tokenizer = Tokenizer.from_file(WORDS)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    once = docs.dropDuplicates(["doc_id"]).coalesce(1)
    assert check_packing(packing.pack_documents(once, WORDS, window=256).collect(), expected, 256) == 0


def test_packing_of_nothing(docs):
    assert packing.pack_documents(docs.where("false"), WORDS).count() == 0


def test_counts_equal_the_library_and_come_from_the_cache(docs, tmp_path, monkeypatch):
    tokenizer = Tokenizer.from_file(BYTES)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    first = token_counts.count_tokens(docs, BYTES, str(tmp_path)).collect()
    assert len(first) == len(TEXTS) + 1
    assert {r.doc_id: r.n_tokens for r in first} == expected
    assert {r.doc_id: r.n_bytes for r in first} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}

    encoded = []
    plain = token_counts._encode
    monkeypatch.setattr(token_counts, "_encode", lambda df, d: encoded.append(df.count()) or plain(df, d))
    more = docs.unionByName(docs.sparkSession.createDataFrame([(99, "new text", ""), (98, "new text", "")], docs.schema))
    second = token_counts.count_tokens(more, BYTES, str(tmp_path)).collect()
    assert encoded == [1]
    assert {r.doc_id: r.n_tokens for r in second if r.doc_id < 90} == expected


def test_only_short_chunks_are_remembered(monkeypatch):
    # Made-up texts without blanks; remembering them whole would take the memory of all texts.
    counter = token_counts.TokenCounter(token_counts.read_definition(BYTES))
    encoder = bpe.ForcedBoundaryEncoder(bpe.read_definition(WORDS))
    for i in range(20):
        text = f"a {'日本語' * 500}{i} b"
        assert counter.count(text) == counter.encoded(text)
        assert encoder.decode(encoder.encode(text))
    assert max(map(len, [*counter, *encoder.memo])) <= 48
