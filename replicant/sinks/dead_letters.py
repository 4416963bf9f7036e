"""Dead-letter sinks, one per table, holding one JSON text per rejected record.

The file form writes Kafka-shaped records (a ``value`` column, no message
key) as Parquet.  Inside a replication batch each batch writes its own
folder, so a replayed batch rewrites rather than duplicates; a standalone
append stream uses the file sink's exactly-once commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from replicant.operators import deadletters

VALUE_SCHEMA = "value string"


def write_batch(letters: DataFrame, root: str, batch_id: int) -> None:
    deadletters.encode(letters).write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read(spark: SparkSession, root: str) -> DataFrame:
    """Every dead letter in a sink from the start, as typed columns."""
    return deadletters.decode(spark.read.schema(VALUE_SCHEMA).parquet(root))


def start_append(letters: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 kafka_options: dict[str, str] | None = None, topic: str | None = None) -> StreamingQuery:
    """Continuously append encoded dead letters to a file sink, or to a Kafka topic."""
    writer = deadletters.encode(letters).writeStream.option("checkpointLocation", checkpoint)
    if kafka_options is not None:
        writer = writer.format("kafka").option("topic", topic)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
    else:
        writer = writer.format("parquet").option("path", root)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
