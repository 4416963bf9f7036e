"""Checks the replicas against exports that were taken after the logs ended, and corrects them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.operators.changes import latest_per_key
from replicant.operators.encode import KEEP_NULLS, image
from replicant.plans import pipeline, tables
from replicant.plans.scratch import scratch_dir
from replicant.presets import ENTITIES
from replicant.sources.logs import LOG_SCHEMA, read_dump, read_log, read_log_stream, stored_log
from replicant.streaming import replicate as rep


def compared(replica: DataFrame, export: DataFrame, entity: Entity) -> DataFrame:
    """Keys that only one side has, or whose rows differ: row_id, difference, and both rows as ``mine`` and ``theirs``."""
    rows = F.struct(*entity.field_names)
    both = replica.select(entity.key, rows.alias("mine")).join(export.dropDuplicates([entity.key]).select(entity.key, rows.alias("theirs")), entity.key, "full_outer")
    difference = (F.when(F.col("mine").isNull(), "missing_in_replica").when(F.col("theirs").isNull(), "missing_in_export")
                  .when(F.col("mine") != F.col("theirs"), "differs"))
    return both.select(F.col(entity.key).alias("row_id"), difference.alias("difference"), "mine", "theirs").filter("difference IS NOT NULL")


def disagreements(replica: DataFrame, export: DataFrame, entity: Entity) -> DataFrame:
    """Keys in which a replica and an export disagree, with the names of the differing columns."""
    differing = F.concat_ws(",", *[F.when(~F.col(f"mine.{f.name}").eqNullSafe(F.col(f"theirs.{f.name}")), F.lit(f.name)) for f in entity.payload_fields])
    return compared(replica, export, entity).select("row_id", "difference", F.when(F.col("difference") == "differs", differing).alias("differing_columns"))


def later_export(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """The source's table as it was after the logs ended."""
    return read_dump(spark, tables.table_path(data_dir, tables.DUMP_TABLES[entity.name] + "_later"), entity)


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which a replica and the source's later export disagree, and whether the key's last record was rejected."""
    parts = []
    for entity in ENTITIES.values():
        found = disagreements(pipeline.replica(spark, data_dir, entity), later_export(spark, data_dir, entity), entity)
        records = pipeline.classified(spark, data_dir, entity).filter(F.col(entity.key).isNotNull())
        last = latest_per_key(records.select(F.col(entity.key).alias("row_id"), "partition", "offset", F.col("error_type").isNotNull().alias("rejected")), "row_id")
        parts.append(found.join(last.filter("rejected").select("row_id", "rejected"), "row_id", "left").select(
            F.lit(entity.name).alias("entity"), "row_id", "difference", "differing_columns", F.coalesce("rejected", F.lit(False)).alias("last_rejected")))
    return reduce(DataFrame.unionByName, parts)


def corrections(replica: DataFrame, export: DataFrame, entity: Entity) -> DataFrame:
    """A change event for every row that disagrees with the export, which makes the replica's row equal to it."""
    op = F.when(F.col("difference") == "missing_in_replica", "c").when(F.col("difference") == "missing_in_export", "d").otherwise("u")
    images = [F.when(F.col(side).isNotNull(), image(entity, side)).alias(name) for side, name in (("mine", "before"), ("theirs", "after"))]
    return compared(replica, export, entity).withColumn("op", op).select(
        F.lit(entity.topic).alias("topic"), "row_id", "op", F.to_json(F.struct(F.col("row_id").alias(entity.key))).alias("key"),
        F.to_json(F.struct("op", *images), KEEP_NULLS).alias("value"))


def publish(events: DataFrame, path: str, after_offset: int) -> None:
    """Appends events to a change log, each at a position of its own after the given offset."""
    position = F.monotonically_increasing_id() + F.lit(after_offset + 1)
    events.select(position.alias("offset"), F.lit(0).alias("partition"), "topic", F.col("key").cast("binary").alias("key"),
                  F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp")).write.mode("append").parquet(path)


def repair(spark: SparkSession, data_dir: str, layout: rep.Layout) -> DataFrame:
    """Replicates all tables, publishes a correction for each row that disagrees with the later export, and replicates those.

    Each replication reads its table's log and a log of corrections, empty at
    first, so the corrections are applied when it goes on from its checkpoint.
    """
    published = {e: f"{layout.root}/corrections/{e.name}" for e in ENTITIES.values()}

    def replicate() -> None:
        sources = {e: read_log_stream(spark, stored_log(tables.log_path(data_dir, e)), rep.BATCH_BYTES).union(read_log_stream(spark, path, rep.BATCH_BYTES)) for e, path in published.items()}
        rep.await_all(spark, [rep.start(spark, e, source, layout) for e, source in sources.items()])

    for entity, path in published.items():
        rep.bootstrap(tables.dump(spark, data_dir, entity), entity, layout)
        spark.createDataFrame([], LOG_SCHEMA).write.parquet(path)
    replicate()
    for entity, path in published.items():
        last = tables.log(spark, data_dir, entity).agg(F.max("offset")).first()[0]
        publish(corrections(rep.read_replica(spark, entity, layout), later_export(spark, data_dir, entity), entity), path, -1 if last is None else last)
    replicate()
    found = reduce(DataFrame.unionByName, [read_log(spark, path) for path in published.values()])
    row_id = F.element_at(F.map_values(F.from_json(F.col("key").cast("string"), "map<string,long>")), 1)
    return found.select("topic", row_id.alias("row_id"), F.get_json_object(F.col("value").cast("string"), "$.op").alias("op"),
                        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction events that made all three replicas equal to the source's later exports."""
    return repair(spark, data_dir, rep.Layout(scratch_dir(spark, "replica-repair")))
