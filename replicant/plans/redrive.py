"""Gives dead letters a second chance after taking off the wrapper of a misconfigured producer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.operators.changes import flatten
from replicant.operators.validate import classify, valid
from replicant.plans import streams, tables
from replicant.plans.scratch import scratch_dir
from replicant.presets import ENTITIES, MALFORMED_PAYLOAD
from replicant.sinks import parquet_replica
from replicant.sources.envelope import decode_envelope
from replicant.streaming import replicate as rep

# The replica folder of redriven changes; no stream gets this far.  The letters hold all that earlier runs applied.
REDRIVE_BATCH = 1 << 62


def unwrapped(payload: Column) -> Column:
    """The JSON text of an object's ``payload`` member, where that is an object itself; else the text as it is."""
    inner = F.try_variant_get(F.try_parse_json(payload), "$.payload", "variant")
    return F.when(F.schema_of_variant(inner).startswith("OBJECT<"), F.to_json(inner)).otherwise(payload)


def redriven(letters: DataFrame, entity: Entity) -> DataFrame:
    """Dead letters classified again at their own log positions, exact copies once, beside their first error."""
    letters = letters.dropDuplicates(["source_topic", "partition", "offset"])
    text = F.when(F.col("error_type") == MALFORMED_PAYLOAD, unwrapped(F.col("raw_payload"))).otherwise(F.col("raw_payload"))
    records = letters.select(text.cast("binary").alias("value"), F.col("source_topic").alias("topic"), "partition", "offset", "timestamp")
    first = letters.select("partition", "offset", F.col("error_type").alias("first_error"))
    return classify(decode_envelope(records, entity), entity).join(first, ["partition", "offset"])


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicates all tables, applies what their dead letters still yield, and tells what became of each letter."""
    layout, parts = rep.Layout(scratch_dir(spark, "redrive")), []
    for entity in ENTITIES.values():
        rep.bootstrap(tables.dump(spark, data_dir, entity), entity, layout)
    rep.await_all(spark, [rep.start(spark, e, streams.source_of(data_dir, e), layout) for e in ENTITIES.values()])
    for entity in ENTITIES.values():
        again = redriven(rep.read_dead_letters(spark, entity, layout), entity)
        parquet_replica.write_batch(flatten(valid(again), entity), layout.replica(entity), REDRIVE_BATCH, entity)
        latest = parquet_replica.read_latest(spark, layout.replica(entity), entity).select(entity.key, "partition", "offset", F.lit(True).alias("on_top"))
        outcome = F.when(F.col("error_type").isNotNull(), "rejected").when(F.col("on_top"), "applied").otherwise("superseded")
        parts.append(again.join(latest, [entity.key, "partition", "offset"], "left").select(
            F.col("topic").alias("source_topic"), "partition", "offset", "first_error", F.col("error_type").alias("new_error"),
            F.col(entity.key).alias("row_id"), outcome.alias("outcome")))
    return reduce(DataFrame.unionByName, parts)
