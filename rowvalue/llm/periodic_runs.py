"""Periodic runs of words: stretches such as a list item, a phrase or a menu said over and over.

A run is a stretch whose words repeat at a distance, its period, at least twice, and that no neighbouring word
prolongs.  Each text is first compressed to a grammar whose rules replace the most frequent pair of neighbours
(Re-Pair).  Every run crosses the boundary between the two halves of some rule, so each rule is examined once,
however often it occurs; what it holds is then translated to all its places, and the pieces of one run merge.

Texts without a repeated window of six words hold no run of the least length and need no grammar.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowvalue.llm.storage import slices

#: Fewest words of a run.
LEAST_WORDS = 12
#: Candidate periods that are examined at once.
MOST_CANDIDATES = 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


class Rule(NamedTuple):
    """A rule's first place in the text (``low``, the ``middle`` between its halves, ``high``) and all its places."""

    low: int
    middle: int
    high: int
    places: Sequence[int]


def grammar(words: list[int]) -> list[Rule]:
    """The rules that a text of word numbers compresses to, but for those too short to hold a run.

    Among pairs of equal frequency the shorter goes first, which keeps the rules balanced.  What remains of the
    text is joined in pairs, level by level, by rules with a single place.
    """
    n = len(words)
    symbol, after, before = list(words), list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i in range(n - 1):
        places[words[i], words[i + 1]].append(i)
    queue = [(-len(found), 2, pair) for pair, found in places.items() if len(found) > 1]
    heapify(queue)
    sizes: dict[int, int] = {}
    rules, fresh = [], max(words, default=0) + 1
    while queue:
        count, size, pair = heappop(queue)
        left, right = pair
        live, free = [], 0
        for i in places[pair]:
            if i >= free and symbol[i] == left and after[i] < n and symbol[after[i]] == right:
                live.append(i)
                free = i + size
        if len(live) < -count:
            places[pair] = live
            if len(live) > 1:
                heappush(queue, (-len(live), size, pair))
            continue
        if size >= LEAST_WORDS:
            rules.append(Rule(live[0], after[live[0]], live[0] + size, live))
        del places[pair]
        created = defaultdict(list)
        for i in live:
            second = after[i]
            following, previous = after[second], before[i]
            symbol[i], symbol[second], after[i] = fresh, -1, following
            if previous >= 0:
                created[symbol[previous], fresh].append(previous)
            if following < n:
                before[following] = i
                created[fresh, symbol[following]].append(i)
        sizes[fresh] = size
        for new, found in created.items():
            if len(found) > 1:
                places[new] = found
                heappush(queue, (-len(found), sizes.get(new[0], 1) + sizes.get(new[1], 1), new))
        fresh += 1
    edges = []
    i = 0
    while i < n:
        edges.append(i)
        i = after[i]
    edges.append(n)
    while len(edges) > 2:
        rules += [Rule(a, b, c, [a]) for a, b, c in zip(edges[:-2:2], edges[1:-1:2], edges[2::2]) if c - a >= LEAST_WORDS]
        edges = edges[::2] if len(edges) % 2 else [*edges[::2], n]
    return rules


def window_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Numbers that are equal where windows of 1, 2, 4, ... words are, up to the longest that repeats."""
    ranks, width = [words], 1
    while 2 * width <= len(words):
        last = ranks[-1]
        _, rank = np.unique(last[:-width] * (int(last.max()) + 1) + last[width:], return_inverse=True)
        if int(rank.max()) + 1 == len(rank):
            break
        ranks.append(rank)
        width *= 2
    return ranks


def repeats_six_words(ranks: list[np.ndarray]) -> bool:
    """Whether some window of six words occurs twice; a run repeats at least as many."""
    if len(ranks) < 3:
        return False
    four = ranks[2]
    six = four[:-2] * (int(four.max()) + 1) + four[2:]
    return len(np.unique(six)) < len(six)


def common_length(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on (``a < b``), or before them."""
    n = len(ranks[0])
    length = np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(ranks))):
        width = 1 << level
        if backwards:
            fits, first, second = a - length >= width, a - length - width, b - length - width
        else:
            fits, first, second = b + length + width <= n, a + length, b + length
        same = ranks[level][np.where(fits, first, 0)] == ranks[level][np.where(fits, second, 0)]
        length += (same & fits) * width
    return length


def runs_in_rules(rules: list[Rule], ranks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """For groups of rules: the number of a rule, and start, end and period of each run across its middle."""
    words, n = ranks[0], len(ranks[0])
    order = np.argsort(words, kind="stable")
    by_word = words[order] * n + order
    low, middle, high = (np.array([rule[k] for rule in rules], dtype=np.int64) for k in range(3))
    half = (high - low) // 2
    # A run holds its period once more on one side of the middle, so the word beside the middle stands there too.
    sides = []
    for word_at, first, last in (
        (middle, np.maximum(low, middle - half), middle), (middle - 1, middle, np.minimum(high, middle + half))
    ):
        sides.append((np.searchsorted(by_word, words[word_at] * n + first), np.searchsorted(by_word, words[word_at] * n + last)))
    counts = sum(end - begin for begin, end in sides)
    group = np.cumsum(counts) // MOST_CANDIDATES
    for g in np.unique(group):
        chosen = np.flatnonzero(group == g)
        parts = []
        for (begin, end), at in zip(sides, (middle, middle - 1)):
            size = (end - begin)[chosen]
            rule = np.repeat(chosen, size)
            entry = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[rule]
            parts.append((rule, np.minimum(order[entry], at[rule]), np.maximum(order[entry], at[rule])))
        rule, a, b = (np.concatenate(column) for column in zip(*parts))
        start = np.maximum(a - common_length(ranks, a, b, backwards=True), low[rule])
        end = np.minimum(b + common_length(ranks, a, b), high[rule])
        period = b - a
        long = end - start >= np.maximum(LEAST_WORDS, 2 * period)
        yield rule[long], start[long], end[long], period[long]


def shortest_periods(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of rows alike but for the last column, the period, the one with the shortest."""
    order = np.lexsort(columns[::-1])
    columns = tuple(c[order] for c in columns)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)
    return tuple(c[new] for c in columns)


def merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge the pieces of each run; the rule that holds a run whole has reported it whole."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (int(end.max(initial=0)) + 1))
    new = np.ones(len(order), dtype=bool)
    new[1:] = reach[1:] > reach[:-1]
    return start[new], end[new], period[new]


def find_runs(words: Sequence[object]) -> np.ndarray:
    """The runs of a sequence of words as rows of start, length and shortest period, by start, then period."""
    numbers: dict[object, int] = {}
    coded = [numbers.setdefault(word, len(numbers)) for word in words]
    ranks = window_ranks(np.array(coded, dtype=np.int64))
    if not repeats_six_words(ranks):
        return np.empty((0, 3), dtype=np.int64)
    rules = grammar(coded)
    found = []
    for number, start, end, period in runs_in_rules(rules, ranks):
        for k, s, e, p in zip(*(c.tolist() for c in shortest_periods(number, start, end, period))):
            places = np.asarray(rules[k].places, dtype=np.int64) - rules[k].low
            found.append(np.stack([places + s, places + e, np.full(len(places), p)]))
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    start, end, period = shortest_periods(*merged(*np.concatenate(found, axis=1)))
    order = np.lexsort((period, start))
    return np.stack([start, end - start, period], axis=1)[order]


def without_repeats(words: Sequence[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by blanks, but for those that a run says again after its first period."""
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(word for word, covered in zip(words, np.cumsum(depth).tolist()) if not covered)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text of ``docs`` (``doc_id, text``): ``doc_id, n_words, runs, collapsed``.

    Words stand between blanks and the control characters from tab to carriage return, and are compared as they
    are spelled.  ``runs`` holds start (a word's number from 0), length and shortest period of each run, by start;
    ``collapsed`` is the text said once: what a run repeats is left out, and the other words are joined by a blank.
    A null or blank text has no words, no runs and an empty ``collapsed``.  One row comes out for each row that
    goes in, repeated rows included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, runs, collapsed = [], [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    words = (text or b"").split()
                    found = find_runs(words)
                    counts.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), row)) for row in found.tolist()])
                    collapsed.append(without_repeats(words, found) if len(found) else b" ".join(words))
                span = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(span)),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_words long, runs {RUNS}, collapsed string")
