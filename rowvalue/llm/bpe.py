"""Byte-pair encoding and decoding of whole texts with forced-boundary splitting.

A merge can only build symbols of the vocabulary, so two neighbouring symbols that
never stand side by side inside any vocabulary token can never end up in one token.
Every such pair is a certain cut.  A word is cut there first, each fragment is
merged on its own, and the ids are concatenated: the result equals merging the word
as a whole, and one very long word becomes many short ones.

The encoder reads a tokenizer file of the ``tokenizers`` library whose model is a BPE
over byte-level symbols, with a word-end suffix, whose words never hold white space.
Text is looked up by blank-separated chunk in a bounded per-process memo, since most
chunks of a corpus repeat.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from rowvalue.llm.storage import read_definition, slices

#: Most chunks a worker process remembers, and the characters of the longest; others are encoded each time they occur.
MEMO_CHUNKS, MEMO_LENGTH = 700_000, 48
#: Longest word, in symbols, that is remembered by itself.
SHORT_WORD = 2
#: Below this character, lower-casing works letter by letter and every text is in composed form.
PLAIN_LIMIT = "ɐ"
PLAIN_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def byte_symbols() -> dict[int, str]:
    """Byte-level BPE's printable symbol of each byte: printable Latin-1 stands for itself, the rest follow from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Memo(dict):
    """Packed ids by chunk; encodes what is new and remembers it while there is room."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        packed = self.encode(chunk)
        if len(self) < MEMO_CHUNKS and len(chunk) <= MEMO_LENGTH:
            self[chunk] = packed
        return packed


class ForcedBoundaryEncoder:
    """Encodes texts to the ids that the tokenizer file defines, and decodes ids to text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        self.tokenizer.encode_special_tokens = False
        steps = spec["pre_tokenizer"].get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or not steps[0]["invert"]:
            raise ValueError("the tokenizer must keep the matches of one word pattern, as byte-level symbols")
        # The library's white space leaves out the separators 1C to 1F, which Python's has.
        pattern = steps[0]["pattern"]["Regex"].replace(r"[^\s", r"[^\t-\r \x85\xa0")
        self.words = regex.compile(pattern)
        if self.words.search(" "):
            raise ValueError("the tokenizer's words must not hold white space")
        normalizers = (spec["normalizer"] or {}).get("normalizers", [])
        self.plain = [n["type"] for n in normalizers] == PLAIN_NORMALIZERS and r"\s" not in pattern
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        #: Merges inside a word; the tokenizer's own model marks the end of what it gets.
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.last = self.tokenizer.model
        self.symbols = str.maketrans({chr(b): s for b, s in byte_symbols().items()})
        #: Neighbours inside some token: before a word's last symbol, and with it.
        self.joined_inner: set[str] = set()
        self.joined_last: set[str] = set()
        for token in model["vocab"]:
            self._note_neighbours(token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(" " in t or a["lstrip"] or a["rstrip"] for t, a in zip(self.special, spec["added_tokens"])):
            raise ValueError("special tokens must not reach over blanks")
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        size = self.tokenizer.get_vocab_size()
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(size)]
        #: Text that every special token begins with; a chunk without it holds none.
        self.special_start = commonprefix(list(self.special))
        self.memo = Memo(self.encode_chunk)
        self.short: dict[str, list[int]] = {}

    def _note_neighbours(self, token: str) -> None:
        ends = bool(self.suffix) and token.endswith(self.suffix) and token != self.suffix
        letters = token.removesuffix(self.suffix) if ends else token
        pairs = [letters[i : i + 2] for i in range(len(letters) - 1)]
        if pairs and (ends or not self.suffix):
            self.joined_last.add(pairs[-1])
        self.joined_inner.update(pairs[:-1] if ends else pairs)

    def fragments(self, word: str) -> list[str]:
        """The word, in byte-level symbols, cut at every certain boundary."""
        found, start, final = [], 0, len(word) - 2
        for i in range(final + 1):
            if word[i : i + 2] not in (self.joined_last if i == final else self.joined_inner):
                found.append(word[start : i + 1])
                start = i + 1
        found.append(word[start:])
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word in byte-level symbols; the few very short words are remembered."""
        if len(word) <= SHORT_WORD:
            if word not in self.short:
                self.short[word] = self._merged(word)
            return self.short[word]
        return self._merged(word)

    def _merged(self, word: str) -> list[int]:
        if word[-2:] in self.joined_last and self.joined_inner.issuperset(map(add, word[:-2], word[1:-1])) or len(word) < 2:
            return [t.id for t in self.last.tokenize(word)]
        *inner, last = self.fragments(word)
        ids = [t.id for part in inner for t in self.inner.tokenize(part)]
        return ids + [t.id for t in self.last.tokenize(last)]

    def _word_list(self, text: str) -> list[str]:
        if self.plain and text.isascii() and text.isprintable():
            return self.words.findall(text.lower())
        if self.plain and max(text) < PLAIN_LIMIT:
            return [w.encode().decode("latin-1").translate(self.symbols) for w in self.words.findall(text.lower())]
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids, as little-endian unsigned 32-bit integers, of a text without blanks."""
        if not chunk:
            return b""
        ids: list[int] = []
        start = 0
        for hit in self.special_pattern.finditer(chunk) if self.special and self.special_start in chunk else ():
            for word in self._word_list(chunk[start : hit.start()]) if start < hit.start() else ():
                ids += self.encode_word(word)
            ids.append(self.special[hit.group()])
            start = hit.end()
        for word in self._word_list(chunk[start:] if start else chunk) if start < len(chunk) else ():
            ids += self.encode_word(word)
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; no text has no ids."""
        return b"".join(map(self.memo.__getitem__, text.split(" "))) if text else b""

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, special tokens included, as the tokenizer file's decoder puts it together."""
        ids = np.frombuffer(packed, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> ForcedBoundaryEncoder:
    """One encoder, with its memo, for all tasks of a worker process."""
    return ForcedBoundaryEncoder(definition)


def id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = False, text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids``, and with ``decode`` the text ``decoded`` from those ids.

    One row comes out for each row that goes in, repeated rows included.  A null or empty text has an
    empty list of ids and decodes to an empty text.  Other columns of the input are left out.
    """
    definition = read_definition(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        for batch in batches:
            for part in slices(batch, "text"):
                packed = [encoder.encode(t) for t in part.column("text").to_pylist()]
                columns = {"doc_id": part.column("doc_id"), "ids": id_lists(packed)}
                if decode:
                    columns["decoded"] = pa.array([encoder.decode(p) for p in packed], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    source = docs.select("doc_id", docs[text].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts of stored ids (``doc_id, ids``): ``doc_id, text``; null ids give a null text."""
    definition = read_definition(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        for batch in batches:
            lists = batch.column("ids").to_pylist()
            texts = [None if ids is None else encoder.decode(array("I", ids).tobytes()) for ids in lists]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
