"""Packing documents into training sequences by minimum bin slack.

Every document is encoded, ends with an end id, and is cut into full windows and a
rest.  Rests share windows: the longest one waiting opens a window, and a subset-sum
over the other waiting lengths finds the multiset that fills it closest to capacity.
The sums reachable so far are the bits of one integer, so adding a length is a shift
and an "or"; walking back through these integers gives how often each length is used,
and the same filling is repeated while its lengths last.

Each task packs the documents of its own partition with a bounded pool of rests, so
nothing is shuffled and no task needs more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowvalue.llm.bpe import encoder_for
from rowvalue.llm.storage import read_definition, slices

#: Rests that stay in the pool until the partition ends, so that windows find lengths that fit.
WAITING = 2048

#: doc_id, start, packed ids, tokens of the document
Piece = tuple[object, int, bytes, int]


def best_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that the sum comes as close to ``capacity`` as it can without passing it.

    ``counts`` says how many pieces of each length there are.  The search ends at the first exact filling.
    """
    reach, full, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, times = counts[length], 1
        while left and length * times <= capacity and not reach >> capacity:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & full
            left, times = left - times, times * 2
        if reach >> capacity:
            break
    total, used = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


class Packer:
    """Fills windows with pieces and hands out rows of placed pieces."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pool: dict[int, list[Piece]] = {}
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        tokens = len(ids) // 4
        for start in range(0, tokens, self.window):
            piece = (doc_id, start, ids[4 * start : 4 * (start + self.window)], tokens)
            if start + self.window <= tokens:
                self._place([piece])
            else:
                self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        self.pool.setdefault(len(piece[2]) // 4, []).append(piece)
        self.waiting += 1

    def _take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def _place(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, tokens, self.sequence, offset, ids))
            offset += len(ids) // 4
        self.sequence += 1

    def fill(self, keep: int) -> None:
        """Pack until at most ``keep`` rests wait; with 0, everything is placed."""
        while self.waiting > keep:
            longest = max(self.pool)
            counts = {length: len(pieces) - (length == longest) for length, pieces in self.pool.items()}
            used = best_filling({k: n for k, n in counts.items() if n}, self.window - longest)
            used[longest] = used.get(longest, 0) + 1
            slack = self.window - sum(length * n for length, n in used.items())
            repeats = min(len(self.pool[length]) // n for length, n in used.items()) if not slack else 1
            for _ in range(repeats):
                pieces = [self._take(length) for length, n in used.items() for _ in range(n)]
                if slack and self.waiting:  # no length fits any more: a cut piece closes the gap
                    doc_id, start, ids, tokens = self._take(max(self.pool))
                    pieces.append((doc_id, start, ids[: 4 * slack], tokens))
                    self._wait((doc_id, start + slack, ids[4 * slack :], tokens))
                elif slack:
                    self._place_last(pieces)
                    return
                self._place(pieces)

    def _place_last(self, pieces: list[Piece]) -> None:
        """The partition's last tokens go into sequences as long as powers of two, which need no padding."""
        left = sum(len(p[2]) // 4 for p in pieces)
        pieces = pieces[::-1]
        while left:
            room, chosen = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                doc_id, start, ids, tokens = pieces.pop()
                chosen.append((doc_id, start, ids[: 4 * room], tokens))
                if len(ids) > 4 * room:
                    pieces.append((doc_id, start + room, ids[4 * room :], tokens))
                room -= len(chosen[-1][2]) // 4
            self._place(chosen)

    def batch(self) -> pa.RecordBatch:
        columns, self.rows = list(zip(*self.rows)), []
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "packed_ids"]
        return pa.RecordBatch.from_pydict({n: pa.array(c) for n, c in zip(names, columns)})


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of ``docs`` (``doc_id, text``) in exactly one sequence of at most ``window`` tokens.

    Returns a row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, packed_ids``, where
    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's, ``doc_tokens`` includes
    the end id, and ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers.  A null or empty text
    is one end id.  Repeated rows are packed as often as they occur.  Other columns are left out.
    """
    definition = read_definition(tokenizer_file)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        packer = Packer(window, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    packer.add(doc_id, encoder.encode(text) + end)
                packer.fill(WAITING)
                if packer.rows:
                    yield packer.batch()
        packer.fill(0)
        if packer.rows:
            yield packer.batch()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, packed_ids binary"
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
