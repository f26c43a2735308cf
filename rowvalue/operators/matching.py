"""Scores of rows by the weighted query texts that they match, without a table of rows and texts.

Rows and texts are packed into blocks, and every block of rows meets every block of texts.  A task looks each row up
among the texts of every set of constrained columns, so no row is copied for these sets, and what is written grows
with the rows and the texts but not with the matches.

A text is looked up by a 64-bit hash of its clauses, and 32 bits of another hash confirm what is found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvalue.session import work_table

#: Rows and texts in a block; a task holds one of each, at about 150 and 20 bytes an entry.
ROWS, TEXTS = 1 << 18, 1 << 20
#: Sums that a task holds at once when each row has one for every owner of texts.
SUMS = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def clause_hashes(place: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of clauses: the number of the column, and the bits of the value it must have."""
    first = mixed(bits ^ mixed(place.astype(np.uint64) + np.uint64(1)))
    return first, mixed(first ^ np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def _hash_texts(id_place: int):
    """``columns, h1, h2`` of each text before its other columns; ``columns`` has a bit for each constrained one.

    All three are 0 for a text without clauses.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            place, value, exact = (batch.column(c).flatten() for c in ("place", "value", "exact"))
            place = place.to_numpy().astype(np.uint64)
            bits = np.where(place == id_place, exact.fill_null(0).to_numpy().view(np.uint64), value.to_numpy().view(np.uint64))
            lengths = batch.column("place").value_lengths().to_numpy()
            some = lengths > 0
            found = np.zeros((3, len(lengths)), np.uint64)
            if some.any():
                starts = np.cumsum([0, *lengths[:-1]])[some]
                found[:, some] = [np.bitwise_xor.reduceat(p, starts) for p in (np.uint64(1) << place, *clause_hashes(place, bits))]
            rest = {c: batch.column(c) for c in batch.schema.names if c not in ("place", "value", "exact")}
            yield pa.RecordBatch.from_pydict({**dict(zip(("columns", "h1", "h2"), found.view(np.int64))), **rest})

    return run


def _packed(most: int):
    """Rows of up to ``most`` entries: an array for each column."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        ends = pa.array([0, rows.num_rows], pa.int32())
        arrays = [pa.ListArray.from_arrays(ends, pa.concat_arrays(c.chunks)) for c in rows.columns]
        return pa.RecordBatch.from_arrays(arrays, names=rows.column_names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= most:
                yield block(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield block(pa.Table.from_batches(held))

    return run


def _blocks(df: DataFrame, most: int, name: str) -> DataFrame:
    schema = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in df.schema)
    return work_table(df.mapInArrow(_packed(most), schema), name)


def matches(values: list[np.ndarray], columns: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and the texts that they match, by place, for each set of constrained columns in turn."""
    order = np.lexsort((h1.view(np.uint64), columns))
    columns, h1, h2 = columns[order], h1[order].view(np.uint64), h2[order].view(np.uint64)
    hashes = [clause_hashes(np.array([k]), v.view(np.uint64)) for k, v in enumerate(values)]
    none = np.zeros((2, len(values[0])), np.uint64)
    starts = np.flatnonzero(np.append(True, columns[1:] != columns[:-1])).tolist()
    for start, end in zip(starts, [*starts[1:], len(columns)]):
        used = [none, *(h for k, h in enumerate(hashes) if int(columns[start]) >> k & 1)]
        sought = np.bitwise_xor.reduce([h[0] for h in used])
        at = start + np.minimum(np.searchsorted(h1[start:end], sought), end - start - 1)
        rows = np.flatnonzero(h1[at] == sought)
        at = at[rows]
        same = h2[at] == np.bitwise_xor.reduce([h[1][rows] for h in used])
        yield rows[same], order[at[same]]


def _look_up(names: Sequence[str], count: bool):
    """``id, n`` for a block of rows that meets a block of texts: weights by row, or numbers of rows by the texts' ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                def entries(name: str) -> np.ndarray:
                    return batch.column(name)[i].values.to_numpy(zero_copy_only=False)

                ids, weight = entries("_id"), entries("weight")
                total = np.zeros(len(weight if count else ids), np.int64)
                # A null arrives as NaN, which no text asks for.
                for rows, texts in matches([entries(n) for n in names], *map(entries, ("columns", "h1", "h2"))):
                    if count:
                        total += np.bincount(texts, minlength=len(total))
                    else:
                        total[rows] += weight[texts]
                yield pa.RecordBatch.from_pydict({"id": weight if count else ids, "n": total})

    return run


def _look_up_owners(names: Sequence[str]):
    """``id, owner, n`` for a block of rows that meets a block of texts: weights by row and owner of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                def entries(name: str) -> np.ndarray:
                    return batch.column(name)[i].values.to_numpy(zero_copy_only=False)

                # The owners of one text lie side by side, so that it is looked up once for all of them.
                texts = np.stack([entries(c) for c in ("columns", "h1", "h2")])
                order = np.lexsort(texts[::-1])
                texts, weight = texts[:, order], entries("weight")[order]
                first = np.flatnonzero(np.append(True, (texts[:, 1:] != texts[:, :-1]).any(axis=0)))
                size = np.diff(np.append(first, len(order)))
                owners, owner = np.unique(entries("owner")[order], return_inverse=True)
                ids, values, step = entries("_id"), [entries(n) for n in names], max(1, SUMS // len(owners))
                for start in range(0, len(ids), step):
                    part = slice(start, start + step)
                    total = np.zeros((len(ids[part]), len(owners)), np.int64)
                    for rows, found in matches([v[part] for v in values], *texts[:, first]):
                        times = size[found]
                        at = np.arange(times.sum()) + np.repeat(first[found] - np.cumsum(times) + times, times)
                        total[np.repeat(rows, times), owner[at]] += weight[at]
                    row, column = np.nonzero(total)
                    yield pa.RecordBatch.from_pydict({"id": ids[part][row], "owner": owners[column], "n": total[row, column]})

    return run


def matched_weights(rows: DataFrame, texts: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``(id, pop)`` for every row of ``rows``: the sum of the weights of the ``texts`` (``clauses, weight``) that it matches.

    Ids are integers, one row each.  Every text has clauses, and names each column once at most.
    """
    found, blocks = _met(rows, texts, id_col, columns, count=False)
    if not blocks:
        return rows.select(id_col, F.lit(0).cast("long").alias("pop"))
    if blocks > 1:
        found = found.groupBy("id").agg(F.sum("n").alias("n"))
    return work_table(found.select(F.col("id").cast(rows.schema[id_col].dataType).alias(id_col), F.col("n").alias("pop")), "scores")


def matched_weights_by_owner(rows: DataFrame, texts: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``(id, owner, pop)``: for each row, the summed weights of each owner's ``texts`` (``clauses, owner, weight``) that it matches.

    Owners are numbers, and each has a text once.  A text without clauses matches every row.  Sums of 0 are left out.
    """
    found, blocks = _met(rows, texts, id_col, columns, count=False)
    if blocks > 1:
        found = found.groupBy("id", "owner").agg(F.sum("n").alias("n")).where("n <> 0")
    return found.select(F.col("id").cast(rows.schema[id_col].dataType).alias(id_col), "owner", F.col("n").alias("pop"))


def matched_rows(rows: DataFrame, texts: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``(number, rows)``: how many rows each of the distinct ``texts`` (``clauses, number``) matches, if any."""
    found, _ = _met(rows, texts.withColumnRenamed("number", "weight"), id_col, columns, count=True)
    return work_table(found.where("n > 0").groupBy(F.col("id").alias("number")).agg(F.sum("n").alias("rows")), "matched-rows")


def _met(rows: DataFrame, texts: DataFrame, id_col: str, columns: Sequence[str], count: bool) -> tuple[DataFrame, int]:
    """What is found for every block of rows and of texts, by owner if the texts have any, and the number of blocks of texts."""
    owned = ["owner"] if "owner" in texts.columns else []
    lower = [c.lower() for c in columns]
    id_place = columns.index(id_col) if id_col in columns else -1
    known = F.array(*map(F.lit, lower))
    placed = texts.select(
        F.transform("clauses", lambda c: (F.array_position(known, c["name"]) - 1).cast("int")).alias("place"),
        F.col("clauses.value").alias("value"), F.col("clauses.exact").alias("exact"), "weight", *owned,
    )
    if id_place >= 0:  # ids are compared as integers; a fraction equals none
        placed = placed.where(~F.exists(F.arrays_zip("place", "exact"), lambda c: (c["place"] == id_place) & c["exact"].isNull()))
    hashes = ", ".join(f"{c} long" for c in ("columns", "h1", "h2", "weight", *owned))
    hashed = work_table(placed.mapInArrow(_hash_texts(id_place), hashes), "text-hashes")
    size = hashed.count()
    number = size // TEXTS + 1
    # An owner's texts share as few blocks as they can, since each block gives a sum of its own for every row.
    dealt = hashed.repartitionByRange(number, "owner", "h1") if owned and number > 1 else hashed.coalesce(number)
    text_blocks = _blocks(dealt, TEXTS, "text-blocks")
    names = [f"_{k}" for k in range(len(columns))]
    values = [F.col(c).cast("long") if c == id_col else F.col(c).cast("double") + F.lit(0.0) for c in columns]
    row_blocks = _blocks(rows.select(F.col(id_col).cast("long").alias("_id"), *[v.alias(n) for v, n in zip(values, names)]), ROWS, "row-blocks")
    pairs = row_blocks.hint("shuffle_replicate_nl").crossJoin(text_blocks)
    if owned:
        return pairs.mapInArrow(_look_up_owners(names), "id long, owner long, n long"), size and number
    return pairs.mapInArrow(_look_up(names, count), "id long, n long"), size and number
