"""Token ids in Arrow files of equal-length sequences.

A file is in Arrow's IPC file format.  Each row of its batches is one
sequence: a fixed-size list of ids and a fixed-size list of mask bits, which
are false only where the last sequence is filled up.  Every batch but the last
holds the same number of rows, so any sequence is found by arithmetic and read
without copying or decoding.  A second file lists the documents, which lie end
to end in ascending order.  Files follow each other in that order too.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replicant.llm.blocks import text_blocks
from replicant.llm.store import opened
from replicant.llm.tokens import Ragged, tokenizer_file
from replicant.plans.scratch import scratch_dir

BATCH_ROWS = 256
MANIFEST = "path string, first_doc long, documents long, tokens long"


def id_type(vocabulary: int) -> pa.DataType:
    """The narrowest unsigned type that holds every id."""
    return pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()


class SequenceWriter:
    """Lays ids end to end in rows of a fixed length."""

    def __init__(self, sink: pa.NativeFile, length: int, ids: pa.DataType):
        self.length, self.type = length, ids
        self.schema = pa.schema({"ids": pa.list_(ids, length), "mask": pa.list_(pa.bool_(), length)})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held = np.zeros(0, ids.to_pandas_dtype())

    def add(self, ids: np.ndarray) -> None:
        held = np.concatenate([self.held, ids.astype(self.held.dtype)])
        step = BATCH_ROWS * self.length
        upto = len(held) // step * step
        for at in range(0, upto, step):
            self._batch(held[at : at + step], step)
        self.held = held[upto:]

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        lists = [pa.FixedSizeListArray.from_arrays(values, self.length) for values in (pa.array(ids), mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if real := len(self.held):
            self._batch(np.pad(self.held, (0, -real % self.length)), real)
        self.file.close()


class SequenceFile:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, uri: str):
        system, path = opened(uri)
        self.file = pa.ipc.open_file(pa.memory_map(path) if isinstance(system, pa.fs.LocalFileSystem) else system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def ids(self, batch: int) -> np.ndarray:
        """All sequences of a batch as a matrix over the file's own bytes."""
        return self.file.get_batch(batch).column(0).flatten().to_numpy(zero_copy_only=True).reshape(-1, self.length)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch = self.file.get_batch(number // BATCH_ROWS)
        row = number % BATCH_ROWS
        return batch.column(0)[row].values.to_numpy(zero_copy_only=True), batch.column(1)[row].values.to_numpy(zero_copy_only=False)

    def span(self, start: int, stop: int) -> np.ndarray:
        """Ids of the positions from start to stop, across sequences."""
        size = BATCH_ROWS * self.length
        parts = [self.ids(b).reshape(-1)[max(start - b * size, 0) : stop - b * size] for b in range(start // size, -(-stop // size))]
        return np.concatenate([np.zeros(0, np.uint32), *parts])


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes every document's ids and an end id to files under a new folder; returns one row per file.

    Documents are in ascending order of an integer key, within files and
    across them; a null or empty text is only the end id.  A task that runs
    again writes under a new name, and the list, which Spark commits, names
    only the files of the task that succeeded.  No documents: an empty list.
    """
    source = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    ordered = source.repartitionByRange("doc").sortWithinPartitions("doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, made, encoder = f"{folder}/{uuid.uuid4().hex}", None, tokenizer_file(tokenizer)
        first = documents = tokens = 0
        for block in text_blocks(batches, "text"):
            if made is None:
                system, at = opened(path)
                system.create_dir(os.path.dirname(at), recursive=True)
                sinks = [system.open_output_stream(f"{at}.{kind}.arrow") for kind in ("ids", "docs")]
                made = SequenceWriter(sinks[0], length, id_type(len(encoder.opens)))
                index = pa.ipc.new_file(sinks[1], pa.schema({"doc": pa.int64(), "tokens": pa.int64()}))
                first = block.column(0)[0].as_py()
            ids, lengths = encoder.encode(block.column(1))
            made.add(np.insert(ids, np.cumsum(lengths), end_id))
            index.write_batch(pa.RecordBatch.from_arrays([block.column(0), pa.array(lengths + 1)], names=["doc", "tokens"]))
            documents, tokens = documents + len(lengths), tokens + int(lengths.sum()) + len(lengths)
        if made is not None:
            for part in (made, index, *sinks):
                part.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first_doc": first, "documents": documents, "tokens": tokens}])

    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document's ids from the files of write_tokens, and the number of ids before it: doc, start, ids.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    # One row per file: the list is short, whatever the documents hold.
    placed = files.withColumn("start", F.sum("tokens").over(Window.orderBy("first_doc", "path")) - F.col("tokens"))
    many = max(1, files.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            system, at = opened(file["path"])
            sequences, done = SequenceFile(f"{file['path']}.ids.arrow"), 0
            with system.open_input_file(f"{at}.docs.arrow") as source:
                index = pa.ipc.open_file(source)
                for number in range(index.num_record_batches):
                    docs = index.get_batch(number)
                    for part in (docs.slice(i, 2000) for i in range(0, docs.num_rows, 2000)):
                        lengths = part.column(1).to_numpy()
                        ends = done + np.cumsum(lengths)
                        ids = Ragged(sequences.span(done, int(ends[-1])), lengths)
                        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(file["start"] + ends - lengths), ids.packed()], names=["doc", "start", "ids"])
                        done = int(ends[-1])

    schema = T.StructType.fromDDL("doc long, start long, ids binary")
    return placed.select("path", "start").repartition(many).mapInArrow(run, schema)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and sums up each document's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, scratch_dir(spark, "token-files"))
    return read_tokens(files).select(
        F.col("doc").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
