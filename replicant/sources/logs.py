"""Change-log and dump readers.

A change log has the columns a log consumer returns: ``offset``,
``partition``, ``topic``, ``key``, ``value``, ``timestamp``.  It can be read
as a batch (backfill), as a file stream of Kafka-shaped Parquet files, or
straight from Kafka.  Schemas are always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replicant.entity import Entity

LOG_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def dump_schema(entity: Entity) -> T.StructType:
    """Typed schema of an exported replica table."""
    return T.StructType.fromDDL(",".join(f"{f.name} {f.stored_type}" for f in entity.fields))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a change log stored as Parquet."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_dump(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Batch scan of an exported replica with the entity's stored types."""
    return spark.read.schema(dump_schema(entity)).parquet(path)


def read_log_stream(spark: SparkSession, path: str, batch_bytes: int | None = None) -> DataFrame:
    """Stream of Kafka-shaped Parquet files landing in ``path``; a batch takes files of at most ``batch_bytes`` together."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", str(batch_bytes))
    return reader.parquet(path)


def stored_log(path: str) -> str:
    """A pattern that a file stream accepts for a log stored as one file or as a folder of part files."""
    return f"{path[:-1]}[{path[-1]}]"


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to one topic from the earliest offset.

    Needs the spark-sql-kafka package on the classpath.  The result has the
    same columns as :data:`LOG_SCHEMA`, so every downstream operator is
    shared with the file and batch paths.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])


def time_bounds(logs: list[DataFrame]):
    """Least and greatest record timestamp over several logs (one aggregate each)."""
    lows, highs = [], []
    for log in logs:
        row = log.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        if row["lo"] is not None:
            lows.append(row["lo"])
            highs.append(row["hi"])
    return (min(lows), max(highs)) if lows else (None, None)


def land_slice(log: DataFrame, path: str, lo, hi, index: int, slices: int) -> None:
    """Append slice ``index`` of ``slices`` equal slices of arrival time in [lo, hi] to ``path``.

    Replays a stored log through the streaming path the way a consumer
    tailing it would deliver it: slice by slice, in arrival order.  Each
    slice is written with the job's full parallelism; exact copies share
    their arrival time and so land in the same slice.
    """
    step = (hi - lo) / slices
    cond = F.col("timestamp") >= F.lit(lo + step * index) if index > 0 else F.lit(True)
    if index < slices - 1:
        cond = cond & (F.col("timestamp") < F.lit(lo + step * (index + 1)))
    log.filter(cond).write.mode("append").parquet(path)
