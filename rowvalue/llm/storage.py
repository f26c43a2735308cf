"""Written intermediate tables and byte-bounded Arrow batches for the operators of this package."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rowvalue.session import shared_dir

#: Text bytes that a Python worker turns into objects at once.
SLICE_BYTES = 8 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder in the cluster's shared work folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from the shared folder.

    Later steps start from the files, so neither a second use nor a lost executor repeats the work.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``most`` bytes of the text column; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def read_definition(path: str) -> str:
    """A tokenizer file's content, which travels to the workers with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()
