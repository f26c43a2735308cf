"""Near-duplicate documents: an exact Jaccard join on word shingles with partition signatures.

Two sets of sizes a and b with a Jaccard similarity of at least 3/4 differ in at most
(a + b) / 7 elements.  The domain of shingle hashes is cut into as many ranges as fit a
set's size, and what a set holds in one range is one of its *parts*.  Every differing
element spoils one part at most, so similar sets have a part in common, and they have one
among the first (a + b) / 7 + 1 of each when both list their parts in the same order.
These parts are the signatures.  Sizes are banded by powers of four; a set also signs the
next band if a similar set can lie there.

The order puts parts that consist of very common shingles last, so that a passage which
thousands of documents quote makes them neighbours only if they consist of little else.

The smallest set with a signature leads all others that have it.  Each set first meets one
leader and some of its followers.  Groups that this leaves unconnected are cut into tiles in
which every two unconnected members meet, after a bound from histograms has ruled out
most of them.  Tasks compare the sets of a tile and return only links that join two
components, so the links never outnumber the sets, and no component is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvalue.llm.components import connected_components
from rowvalue.llm.storage import slices, written

SHINGLE_WORDS = 5
#: Similarity of linked documents, in hundredths.
LINKED = 75
#: Most common shingles that are put last; a bound on what is sent to tasks, on which no result depends.
COMMON_SHINGLES = 50_000
#: Documents of one batch that must share a shingle for it to be counted as common.
COMMON_IN_BATCH = 8
#: Bins of the histogram that bounds the difference of two sets, of one byte each: for small sets, and at most.
BINS, MOST_BINS = 1 << 8, 1 << 13
#: Shingles of a group that one task compares with as many others.  A set counts for ``LEAST_LOAD`` at least.
BLOCK, LEAST_LOAD = 1 << 20, 512
LOAD = f"greatest(size, {LEAST_LOAD}) as load"
TILE = ["leader", "i", "j"]
#: Groups of a common signature are led by one set for each of so many shares, and these by the first of them.
SHARES = 32

#: Text bytes whose words are hashed at once; every byte takes about 30 in memory.
HASHED_BYTES = 1 << 20
#: Words of 64 bits in the filter that finds the documents to compare; a bound on what is broadcast.
FILTER_WORDS = 1 << 18
#: Odd multipliers of the rolling hashes over words and over the bytes of a word.
ORDER = np.uint64(0xD6E8FEB86659FD93)
BYTE_ORDER = 0x9E6C63D0876A9A75


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def byte_values() -> np.ndarray:
    """A random number for each byte: A to Z have those of a to z, and bytes that part words have 0."""
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


BYTE_VALUES = byte_values()


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 1 to ``count``, modulo 2^64."""
    return np.multiply.accumulate(np.full(count, base, np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words in each text."""
    values = BYTE_VALUES[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    is_word = values != 0
    starts = np.flatnonzero(is_word & ~np.append(False, is_word[:-1]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    # A power for each place in the buffer; the inverse power of a word's start makes its hash free of its place.
    room = 1 << max(len(values), HASHED_BYTES).bit_length()
    values *= powers(BYTE_ORDER, room)[: len(values)]
    return mixed(np.add.reduceat(values, starts) * powers(pow(BYTE_ORDER, -1, 1 << 64), room)[starts]), counts


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a shorter text is one shingle, one without words has none."""
    hashes, sizes = word_hashes([(t or "").encode("utf-8", "replace") for t in texts])
    rolled = rolling(hashes, SHINGLE_WORDS) if len(hashes) >= SHINGLE_WORDS else hashes[:0]
    found, start = [], 0
    for size in sizes.tolist():
        if size >= SHINGLE_WORDS:
            ordered = np.sort(rolled[start : start + size - SHINGLE_WORDS + 1])
            found.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            found.append(rolling(hashes[start : start + size], size) if size else hashes[:0])
        start += size
    return found


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, in which their order counts."""
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total *= ORDER
        total += hashes[i : len(hashes) - width + 1 + i]
    return mixed(total)


def set_id(elements: np.ndarray) -> int:
    """A signed 64-bit name of the whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return bool(shared) and 100 * shared >= LINKED * (len(a) + len(b) - shared)


def histogram(elements: np.ndarray) -> bytes:
    """Elements in each equal range of the domain; counts over 255 stay there, which keeps the bound.

    Large sets have more ranges, one for every two to four elements: in wide ones the counts of any two sets are alike.
    """
    bins = min(max(BINS, 1 << len(elements).bit_length() >> 2), MOST_BINS)
    counts = np.bincount((elements >> np.uint64(65 - bins.bit_length())).astype(np.int64), minlength=bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def folded(counts: np.ndarray, bins: int) -> np.ndarray:
    """The histogram of the same set with fewer bins."""
    return np.minimum(counts.reshape(bins, -1).sum(1, dtype=np.int64), 255)


class Histograms:
    """Histograms and sizes of sets, by place."""

    def __init__(self, bins: list[bytes], size: np.ndarray):
        self.size, self.fine = size, [np.frombuffer(b, np.uint8) for b in bins]
        self.coarse = np.array([f if len(f) == BINS else folded(f, BINS) for f in self.fine], np.uint8).reshape(-1, BINS)

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the sets at ``a`` and ``b`` may be linked: their counts differ no more than linked sets do."""
        a, b = np.broadcast_arrays(a, b)
        most = (100 - LINKED) * (self.size[a] + self.size[b]) // (100 + LINKED)
        found = np.abs(self.size[a] - self.size[b]) <= most
        x, y = self.coarse[a[found]], self.coarse[b[found]]
        found[found] = (np.maximum(x, y) - np.minimum(x, y)).sum(-1, dtype=np.int64) <= most[found]
        for i in np.flatnonzero(found).tolist():
            x, y = self.fine[a[i]], self.fine[b[i]]
            bins = min(len(x), len(y))
            if bins > BINS:
                found[i] = np.abs(folded(x, bins) - folded(y, bins)).sum() <= most[i]
        return found


def most_different(a: int, b: int) -> int:
    """Elements in which linked sets of these sizes differ at most."""
    return (100 - LINKED) * (a + b) // (100 + LINKED)


def signatures(elements: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures of a set and whether each is common, for its own size band and the next if linked sets can lie there."""
    size = len(elements)
    largest = 100 * size // LINKED
    if len(common):
        at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        rare = common[at] != elements
    else:
        rare = np.ones(size, bool)
    scrambled = mixed(elements)
    for level in sorted({n.bit_length() + n.bit_length() % 2 for n in (size, largest)}):
        partner = min(largest, (1 << level) - 1)
        wanted = most_different(size, partner) + 1
        bits = level - 1 if level > 7 else level + 3  # small sets get narrower ranges, mostly of one element
        place = elements >> np.uint64(64 - bits)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        parts = mixed(np.add.reduceat(scrambled, starts) + np.uint64(level))
        is_common = ~np.logical_or.reduceat(rare, starts)
        order = np.lexsort((parts, is_common))[:wanted]
        parts, is_common = parts[order], is_common[order]
        if len(parts) < wanted:  # too few parts to be sure of a common one: meet all such sets of the band
            parts, is_common = np.append(parts, np.uint64(level)), np.append(is_common, True)
        yield parts, is_common


def _describe(docs: DataFrame) -> DataFrame:
    """A row per document with its set's id, size and histogram, and rows that count common shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for part in slices(batch, "text", HASHED_BYTES):
                sets += shingle_sets(part.column("text").to_pylist())
            bins = [histogram(s) for s in sets]
            nothing = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([set_id(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(bins, pa.binary()), nothing, nothing],
                names=names,
            )
            found, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), np.empty(0, int))
            often = times >= COMMON_IN_BATCH
            empty = [pa.nulls(int(often.sum()), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
            counts = [pa.array(found[often].astype(np.int64)), pa.array(times[often].astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*empty, *counts], names=names)

    names = ["doc_id", "node", "size", "bins", "shingle", "times"]
    return docs.mapInArrow(run, "doc_id long, node long, size long, bins binary, shingle long, times long")


def _sign(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``signature, share, node``: every set's signatures; copies within a task sign once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text", HASHED_BYTES):
                keys, shares, nodes = [], [], []
                for elements in shingle_sets(part.column("text").to_pylist()):
                    node = set_id(elements)
                    if not len(elements) or node in signed:
                        continue
                    signed.add(node)
                    for parts, is_common in signatures(elements, common):
                        keys.append(parts)
                        shares.append(np.where(is_common, 1 + node % SHARES, 0).astype(np.int32))
                        nodes.append(np.full(len(parts), node, np.int64))
                if keys:
                    yield pa.RecordBatch.from_pydict({
                        "signature": np.concatenate(keys).astype(np.int64), "share": np.concatenate(shares), "node": np.concatenate(nodes),
                    })

    return docs.select("text").mapInArrow(run, "signature long, share int, node long")


def _lead(signed: DataFrame) -> DataFrame:
    """``signature, share, leader, member``: each group's smallest node beside every other one.

    The groups stream past in order, so their size does not matter.  Groups of one vanish, but for those that
    are only a share of a signature, where the leader also stands beside itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = leader = None  # of the row before
        for batch in batches:
            key, share, node = (batch.column(c).to_numpy() for c in ("signature", "share", "node"))
            if not len(key):
                continue
            new = np.append(True, (key[1:] != key[:-1]) | (share[1:] != share[:-1]))
            new[0] = last is None or last[:2] != (key[0], share[0])
            first = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            lead = np.where(first < 0, node[0] if leader is None else leader, node[np.maximum(first, 0)])
            before = np.append(node[0] if last is None else last[2], node[:-1])
            keep = np.where(new, share > 0, node != before)
            last, leader = (key[-1], share[-1], node[-1]), lead[-1]
            yield pa.RecordBatch.from_pydict(
                {"signature": key[keep], "share": share[keep], "leader": lead[keep], "member": node[keep]}
            )

    dealt = signed.repartition("signature", "share").sortWithinPartitions("signature", "share", "node")
    return dealt.mapInArrow(run, "signature long, share int, leader long, member long")


def possibly_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``maybe``: true for every row with one of the ``ids`` (``doc_id``), and for a few others.

    So a join by id can leave all other rows where they are.  The ids set bits in a table of at most
    ``FILTER_WORDS`` rows, which is broadcast.
    """
    def placed(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
        return df.withColumn("place", place).withColumn("word", F.expr("place div 64")).withColumn("bit", F.expr("shiftleft(1L, cast(place % 64 as int))"))

    words = placed(ids).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = placed(docs).join(F.broadcast(words), "word", "left")
    return found.select(*docs.columns, F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False)).alias("maybe"))


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Leave out pairs that their sizes or histograms prove too different."""
    def side(name: str) -> DataFrame:
        return sets.select(*[F.col(c).alias(f"{c}_{name}") for c in ("node", "size", "bins")]).withColumnRenamed(f"node_{name}", name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins, size = ([batch.column(f"{c}_{x}") for x in "ab"] for c in ("bins", "size"))
                both = Histograms(bins[0].to_pylist() + bins[1].to_pylist(), np.concatenate(size))
                place = np.arange(batch.num_rows)
                yield batch.select(["a", "b"]).filter(pa.array(both.alike(place, place + batch.num_rows)))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "bins_a", "bins_b", "size_a", "size_b")
    return both.mapInArrow(run, "a long, b long")


def connected(root: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
    """Components of rows, each with the pairs of rows that joined it; rows of equal ``root`` are joined from the start.

    ``near(x, others)`` tells which other rows are close to ``x``.  Only rows that no component has reached are asked
    about, so a group of copies takes one comparison for each, and there are never more pairs than rows.
    """
    left = np.arange(len(root))
    while len(left):
        first = root[left] == root[left[0]]
        members, left, pairs = left[first].tolist(), left[~first], []
        for x in members:  # grows while rows are reached
            if not len(left):
                break
            hits = left[near(x, left)]
            if len(hits):
                reached, at = np.unique(root[hits], return_index=True)
                pairs += [(x, y) for y in hits[at].tolist()]
                joined = np.isin(root[left], reached)
                members += left[joined].tolist()
                left = left[~joined]
        yield np.array(members), pairs


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from rows that are ordered by tile."""
    held: list[pa.RecordBatch] = []  # rows of the tile that may go on in the next batch
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch])
            new = np.arange(rows.num_rows) == 0
            for name in TILE:
                key = rows.column(name).to_numpy()
                new[1:] |= key[1:] != key[:-1]
            starts = np.flatnonzero(new).tolist()
            for start, end in zip(starts, starts[1:]):
                yield rows.slice(start, end - start)
            held = rows.slice(starts[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE).sortWithinPartitions(*TILE)


def links_within(tile: pa.Table) -> list[tuple[int, int]]:
    """Links between the sets of a tile that connect all that belongs together, by comparing whole texts."""
    nodes, roots, sets = [], [], []
    for batch in tile.to_batches():
        for part in slices(batch, "text", HASHED_BYTES):
            for node, root, elements in zip(part.column("node").to_pylist(), part.column("root").to_pylist(), shingle_sets(part.column("text").to_pylist())):
                if set_id(elements) == node:  # a document's id may have several texts
                    nodes.append(node)
                    roots.append(root)
                    sets.append(elements)
    if len(nodes) < 2:
        return []
    size = np.array([len(s) for s in sets])
    bins = Histograms(list(map(histogram, sets)), size)
    known, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(size)[:-1])
    held = np.zeros(len(known), bool)

    def near(x: int, others: np.ndarray) -> np.ndarray:
        found = bins.alike(x, others)
        held[places[x]] = True
        shared = np.array([np.count_nonzero(held[places[y]]) for y in others[found].tolist()], np.int64)
        held[places[x]] = False
        found[found] = 100 * shared >= LINKED * (size[x] + size[others[found]] - shared)
        return found

    return [(nodes[x], nodes[y]) for _, pairs in connected(np.array(roots), near) for x, y in pairs]


def _linked(tiles: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a, b`` between the sets of each tile (``leader, i, j, node, root``), fewer than it has rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_tiles(batches):
            if found := links_within(tile):
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])

    placed = written(tiles.join(sets.select("node", F.col("chosen_id").alias("doc_id")), "node"), "tiles")
    texts = placed.join(possibly_among(docs, placed.select("doc_id")).where("maybe"), "doc_id").select(*TILE, "node", "root", "text")
    return written(by_tile(texts).mapInArrow(run, "a long, b long"), "linked-sets")


def _around_leaders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Tiles in which every set of ``pairs`` (leader ``a``, member ``b``) meets one leader and some of its other members."""
    first = pairs.groupBy("b").agg(F.min("a").alias("leader")).withColumnRenamed("b", "node")
    sized = first.join(sets.selectExpr("node", LOAD), "node")
    blocks = sized.groupBy("leader").agg(F.ceil(F.sum("load") / BLOCK).cast("int").alias("blocks"))
    members = sized.join(blocks, "leader").select("leader", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("i"), "node")
    leaders = blocks.select("leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), F.col("leader").alias("node"))
    return members.union(leaders).select("leader", "i", F.lit(0).alias("j"), "node", F.col("node").alias("root"))


def _across(groups: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Tiles in which every two members of a group (``leader, node``) meet that are not connected yet.

    What is connected to the leader need not meet among itself, so a few strangers in a large group of copies
    meet each copy once.  Groups that are connected vanish.
    """
    own, others, settled = F.col("own"), F.col("others"), F.col("settled")
    rooted = (
        groups.join(roots.toDF("leader", "leader_root"), "leader", "left").join(roots, "node", "left")
        .join(sets.selectExpr("node", LOAD), "node").withColumn("root", F.coalesce("root", "node"))
        .withColumn("is_settled", F.col("root") == F.coalesce("leader_root", "leader"))
    )
    blocks = rooted.groupBy("leader").agg(*[
        F.ceil(F.sum(F.when(F.col("is_settled") == side, F.col("load")).otherwise(0)) / BLOCK).cast("int").alias(name)
        for name, side in (("settled", True), ("others", False))
    ]).where("others > 0")
    place = F.xxhash64("node")
    met = F.when(F.col("is_settled"), F.sequence(F.lit(0), others - 1)).otherwise(F.array_remove(F.sequence(F.lit(0), others + settled - 1), own))
    return (
        rooted.join(blocks, "leader")
        .withColumn("own", F.when(F.col("is_settled"), others + F.pmod(place, settled)).otherwise(F.pmod(place, others)).cast("int"))
        .withColumn("met", F.explode(met))
        .select("leader", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "node", "root")
    )


def _narrowed(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Smaller groups ``leader, node`` from each tile: sets that chains of similar histograms join, if links may be missing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_tiles(batches):
            node, root, size = (tile.column(c).to_numpy() for c in ("node", "root", "size"))
            for rows, _ in connected(np.arange(len(node)), Histograms(tile.column("bins").to_pylist(), size).alike):
                if len(np.unique(root[rows])) > 1:
                    yield pa.RecordBatch.from_pydict({"leader": np.full(len(rows), node[rows].min()), "node": node[rows]})

    described = by_tile(tiles.join(sets.select("node", "size", "bins"), "node"))
    return described.mapInArrow(run, "leader long, node long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``, integer ids).

    Documents are linked if their sets of five-word shingles, without case of A to Z, have a Jaccard similarity of
    at least 0.75.  ``component_id`` is the smallest id that links lead to, the document's own included.  Documents
    without words have no shingles and no links.  Copies, repeated rows included, share a component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(_describe(docs), "shingle-sets")
    own = described.where("node is not null").select("doc_id", "node", "size", "bins")
    counts = described.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    common = counts.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).select("shingle").collect()
    common = np.sort(np.array([r.shingle for r in common], np.int64).astype(np.uint64))
    sets = written(
        own.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("chosen_id"), F.min("size").alias("size"), F.min("bins").alias("bins")),
        "distinct-sets",
    )

    led = written(_lead(_sign(docs, common)), "signature-groups")
    shares = led.where("share > 0")
    first = shares.groupBy("signature").agg(F.min("leader").alias("first"))
    pairs = written(
        led.where("share = 0").select(F.col("leader").alias("a"), F.col("member").alias("b"))
        .union(shares.join(first, "signature").select("first", "member")).where("a <> b").distinct(),
        "signature-leaders",
    )
    links = _linked(_around_leaders(_possible(pairs, sets), sets), sets, docs)
    roots = written(connected_components(links), "connected-sets")

    groups = pairs.toDF("leader", "node").union(pairs.select("a", F.col("a").alias("b")).distinct())
    rest = written(_narrowed(_across(groups, roots, sets), sets), "unconnected-groups")
    if not rest.isEmpty():
        roots = connected_components(links.union(_linked(_across(rest, roots, sets), sets, docs)))

    placed = own.select("doc_id", "node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
