"""Checkpointed streaming replication of one or more entities.

One streaming query per entity reads its change log once, in batches of
bounded size.  Decoding and classification are ordinary streaming
projections.  Inside ``foreachBatch`` each micro-batch is reduced to its flat
columns, with the payload text of rejects only, and kept while three things
are written from it: valid changes, compacted per key, to the batch's replica
folder, rejects to its dead-letter folder, and its figures.  Every write
replaces only its own batch folder, so the batch Spark replays after a restart
leaves no double effect.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from typing import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replicant.entity import Entity
from replicant.operators.changes import POSITION, flatten
from replicant.operators.deadletters import dead_letters
from replicant.operators.validate import classify, invalid, valid
from replicant.sinks import dead_letters as dl_sink
from replicant.sinks import parquet_replica
from replicant.sources.envelope import decode_envelope
from replicant.sources.logs import read_log_stream
from replicant.streaming import freshness

# Size of the log files that one batch reads; a single larger file is one batch.
BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Layout:
    """Where one replication run keeps its replicas, dead letters and checkpoints."""

    root: str

    def replica(self, entity: Entity) -> str:
        return f"{self.root}/replicas/{entity.name}"

    def dead_letters(self, entity: Entity) -> str:
        return f"{self.root}/dead_letters/{entity.dead_letter_topic}"

    def figures(self, entity: Entity) -> str:
        return f"{self.root}/figures/{entity.name}"

    def checkpoint(self, entity: Entity) -> str:
        return f"{self.root}/checkpoints/{entity.name}"


def written_columns(classified: DataFrame, entity: Entity) -> DataFrame:
    """What the writes of a batch need: flat values, and the payload text of rejects."""
    payload = F.when(F.col("error_type").isNotNull(), F.col("raw_value")).alias("raw_value")
    values = [F.col(f.name).cast(f.stored_type).alias(f.name) for f in entity.fields]
    return classified.select("op", *values, *POSITION, "topic", "timestamp", "error_type", payload)


class BatchWriter:
    """The per-batch work of a replication: replica changes, dead letters, then figures.

    ``after_write(batch_id)`` runs once all writes are done and before Spark
    commits the batch; replication itself does not need it.
    """

    def __init__(self, entity: Entity, layout: Layout, after_write: Callable[[int], None] | None = None):
        self.entity = entity
        self.layout = layout
        self.after_write = after_write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = written_columns(batch, self.entity).persist()
        try:
            self.write(rows, batch_id + 1)
            freshness.write_figures(rows, self.layout.figures(self.entity), batch_id + 1)
        finally:
            rows.unpersist()
        if self.after_write is not None:
            self.after_write(batch_id)

    def write(self, classified: DataFrame, folder_id: int) -> str:
        """Replica changes and dead letters of classified records; returns the replica folder's version."""
        version = parquet_replica.write_batch(flatten(valid(classified), self.entity), self.layout.replica(self.entity), folder_id, self.entity)
        dl_sink.write_batch(dead_letters(invalid(classified)), self.layout.dead_letters(self.entity), folder_id)
        return version


def classified_stream(spark: SparkSession, entity: Entity, source: str | DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    stream = source if isinstance(source, DataFrame) else read_log_stream(spark, source, batch_bytes)
    return classify(decode_envelope(stream, entity), entity)


def bootstrap(dump: DataFrame, entity: Entity, layout: Layout) -> str:
    """Write the export as the replica's batch 0; returns the folder's version."""
    return parquet_replica.write_snapshot(dump, layout.replica(entity), entity)


def start(spark: SparkSession, entity: Entity, source: str | DataFrame, layout: Layout,
          batch_bytes: int = BATCH_BYTES, available_now: bool = True,
          after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the replication query of one entity; ``source`` is a landing folder, read in batches of bounded size, or a stream."""
    writer = (classified_stream(spark, entity, source, batch_bytes).writeStream
              .foreachBatch(BatchWriter(entity, layout, after_write))
              .option("checkpointLocation", layout.checkpoint(entity))
              .queryName(f"replicate_{entity.name}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; the first failure, earlier ones included, stops the others and is raised."""
    while True:
        # Queries that end from here on wake the wait below; those that ended before are looked at now.
        spark.streams.resetTerminated()
        failures = [query.exception() for query in queries if not query.isActive and query.exception() is not None]
        if failures:
            for query in queries:
                query.stop()
            raise failures[0]
        if not any(query.isActive for query in queries):
            return
        with suppress(StreamingQueryException):
            spark.streams.awaitAnyTermination()


def read_replica(spark: SparkSession, entity: Entity, layout: Layout) -> DataFrame:
    return parquet_replica.read_current(spark, layout.replica(entity), entity)


def read_dead_letters(spark: SparkSession, entity: Entity, layout: Layout) -> DataFrame:
    return dl_sink.read(spark, layout.dead_letters(entity))
