"""Runs a function of whole text columns over blocks of bounded size, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text that are worked on at a time; bounds a task's memory.
BLOCK_BYTES = 8 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches gathered, or cut between rows, to about BLOCK_BYTES of the column each."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            base = int(ends[at - 1]) if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES - size, side="right")))
            held.append(batch.slice(at, upto - at))
            size += int(ends[upto - 1]) - base
            at = upto
            if size >= BLOCK_BYTES or at < batch.num_rows:
                yield one_batch(held)
                held, size = [], 0
    if held:
        yield one_batch(held)


def one_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def map_texts(docs: DataFrame, fields: str, compute: Callable[[pa.Array], list[pa.Array]], keep: Iterable[str], text: str = "text") -> DataFrame:
    """The kept columns beside columns computed from a text column.

    fields names and types the computed columns.  A kept column of the same
    name as a computed one is replaced by it; columns not kept are not read.
    """
    added = T.StructType.fromDDL(fields)
    kept = [name for name in dict.fromkeys(keep) if name not in added.names]
    source = docs.select(*[F.col(f"`{name}`") for name in kept], F.col(f"`{text}`").alias("text to map"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text to map"):
            made = compute(block.column("text to map"))
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in kept), *made], names=[*kept, *added.names])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *added.fields]))
