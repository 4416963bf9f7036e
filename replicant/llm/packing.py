"""Packs tokenised documents into windows of one length with little padding.

Windows are filled by Karmarkar and Karp's multiway differencing.  Pieces of
like size start as partial partitions with one piece a window.  The partial
partition whose windows differ most is merged with the next, the fullest
windows of one meeting the emptiest of the other, until one is left; its
windows are nearly equal.  Where a window would exceed the capacity, the same
pieces are dealt to more windows.

Each Spark partition packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replicant.llm.blocks import text_blocks
from replicant.llm.tokens import Ragged, tokenizer_file

# Windows that are balanced against each other at a time.
WINDOWS = 256
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def balance(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deals sizes to a number of windows by differencing; gives each size's window and the windows' loads, fullest first."""
    order = np.argsort(-sizes, kind="stable")
    heap = []
    for turn in range(0, len(order), windows):
        # A partial partition: one load a window, fullest first, and the sizes behind each load.
        loads = np.zeros(windows, np.int64)
        held = order[turn : turn + windows]
        loads[: len(held)] = sizes[held]
        heap.append((int(loads[-1] - loads[0]), turn, loads, held, np.arange(len(held))))
    heapq.heapify(heap)
    turn = len(order)
    while len(heap) > 1:
        _, _, loads, held, at = heapq.heappop(heap)
        _, _, other_loads, other_held, other_at = heap[0]
        loads = loads + other_loads[::-1]
        by_load = np.argsort(-loads, kind="stable")
        place = np.empty(windows, np.int64)
        place[by_load] = np.arange(windows)
        loads, turn = loads[by_load], turn + 1
        merged = np.concatenate([held, other_held]), place[np.concatenate([at, windows - 1 - other_at])]
        heapq.heapreplace(heap, (int(loads[-1] - loads[0]), turn, loads, *merged))
    _, _, loads, held, at = heap[0]
    window = np.empty(len(sizes), np.int64)
    window[held] = at
    return window, loads


def fill(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Each size's window and the number of windows, none of them above the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window, loads = balance(sizes, windows)
        if loads[0] <= capacity:
            return window, windows
        windows += max(1, int(np.maximum(loads - capacity, 0).sum()) // capacity)


def cut(tokens: np.ndarray, capacity: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts documents into whole windows, then near-equal parts of at most `part` tokens; gives each piece's document and length."""
    whole, rest = tokens // capacity, tokens % capacity
    parts = -(-rest // part)
    counts = whole + parts
    doc = np.repeat(np.arange(len(tokens)), counts)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts + whole, counts)
    share = rest[doc] // np.maximum(parts[doc], 1) + (turn < rest[doc] % np.maximum(parts[doc], 1))
    return doc, np.where(turn < 0, capacity, share)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence, numbered from 0, and its offset there."""
    full = lengths == capacity
    sequence = np.empty(len(lengths), np.int64)
    sequence[full] = np.arange(full.sum())
    made, rest = int(full.sum()), np.flatnonzero(~full)
    ends, at = np.cumsum(lengths[rest]), 0
    while at < len(rest):
        base = int(ends[at - 1]) if at else 0
        upto = int(np.searchsorted(ends, base + WINDOWS * capacity, side="right"))
        window, windows = fill(lengths[rest[at:upto]], capacity)
        sequence[rest[at:upto]] = made + window
        made, at = made + windows, upto
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    starts = np.append(True, np.diff(sequence[order]) != 0)[: len(order)]
    offset = np.empty(len(lengths), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(starts, before, 0))
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it begins in the document, its ids, and where it lies in which sequence.

    Every document is its token ids and an end id, so a null or empty text is
    one token; every token lies in exactly one piece.  `ids` holds
    little-endian unsigned 32-bit integers.  Repeated rows are packed like any
    other; columns beside key and text are not read.
    """
    source = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").alias("text to pack"))
    fields = T.StructType.fromDDL(PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches, "text to pack"):
            ids, lengths = tokenizer_file(tokenizer).encode(block.column(1))
            tokens = lengths + 1
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            doc, length = cut(tokens, capacity, max(1, capacity // 4))
            sequence, offset = place(length, capacity)
            start = np.cumsum(length) - length - (np.cumsum(tokens) - tokens)[doc]
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), Ragged(ids, length).packed(), pa.array(tokens[doc]), pa.array(sequence + made), pa.array(offset)],
                names=[key, *fields.names],
            )
            made += int(sequence.max()) + 1

    return source.mapInArrow(run, T.StructType([source.schema[0], *fields]))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, a row per piece with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
