"""Jobs on individual log records: decode, resolve, classify, route, flatten,
compact, parse and dead-letter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.functions.parse import safe_decimal, safe_timestamp
from replicant.operators import deadletters
from replicant.operators.changes import latest_per_key, split_actions
from replicant.operators.integrity import with_constraint_check
from replicant.operators.validate import invalid, resolve_keys, valid
from replicant.plans import pipeline, tables
from replicant.plans.scratch import scratch_dir
from replicant.presets import CONSTRAINT_VIOLATION, ENTITIES, INVENTORY, PRODUCTS, WAREHOUSES
from replicant.sinks import dead_letters as dl_sink
from replicant.sources.envelope import decode_envelope
from replicant.sources.logs import stored_log
from replicant.streaming.freshness import read_figures
from replicant.streaming.replicate import Layout, await_all, start


def decode_inventory_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory log record decoded to op, before and after beside its lineage."""
    return decode_envelope(tables.log(spark, data_dir, INVENTORY), INVENTORY)


def resolve_inventory_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and parent keys of every inventory record, from after, else before."""
    return resolve_keys(decode_inventory_envelopes(spark, data_dir), INVENTORY)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = pipeline.classified(spark, data_dir, PRODUCTS)
    return c.select("topic", "partition", "offset", "op", "product_id", "price", "updated_at", "error_type")


def validate_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    c = pipeline.classified(spark, data_dir, WAREHOUSES)
    return c.select("topic", "partition", "offset", "op", "warehouse_id", "updated_at", "error_type")


def validate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    c = pipeline.classified(spark, data_dir, INVENTORY)
    return c.select("topic", "partition", "offset", "op", "inventory_id", "error_type")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds valid records to the replicas and invalid ones to the dead letters; returns both counts per topic.

    The counts are the figures that the replication leaves of each batch, so every log is read once.
    """
    layout = Layout(scratch_dir(spark, "route-events"))
    await_all(spark, [start(spark, e, stored_log(tables.log_path(data_dir, e)), layout) for e in ENTITIES.values()])
    figures = reduce(DataFrame.unionByName, [read_figures(spark, layout.figures(e)) for e in ENTITIES.values()])
    return figures.groupBy("topic").agg(F.sum("records").alias("records"), F.sum("valid").alias("valid"), F.sum(F.col("records") - F.col("valid")).alias("invalid"))


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.changes(spark, data_dir, PRODUCTS)


def flatten_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.changes(spark, data_dir, WAREHOUSES)


def flatten_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.changes(spark, data_dir, INVENTORY)


def latest_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent valid change per inventory key, by log position."""
    return latest_per_key(pipeline.changes(spark, data_dir, INVENTORY), INVENTORY.key)


def inventory_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest change per inventory key as an upsert row or a bare delete key."""
    return split_actions(latest_inventory_changes(spark, data_dir), INVENTORY)


def price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price text of the products log with its DECIMAL(10,2) value."""
    d = decode_envelope(tables.log(spark, data_dir, PRODUCTS), PRODUCTS)
    texts = d.select(F.col("after.price").alias("price_text")).filter(F.col("price_text").isNotNull()).distinct()
    return texts.select("price_text", safe_decimal("price_text").alias("price"))


def timestamp_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct updated_at text of the three logs with its UTC instant."""
    parts = [decode_envelope(tables.log(spark, data_dir, e), e).select(F.col("after.updated_at").alias("ts_text"))
             for e in ENTITIES.values()]
    texts = reduce(DataFrame.unionByName, parts).filter(F.col("ts_text").isNotNull()).distinct()
    return texts.select("ts_text", safe_timestamp("ts_text").alias("ts"))


def _inventory_letters_sent(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Dead letters of the rejected inventory records, and the sink that holds their JSON texts."""
    letters = deadletters.dead_letters(invalid(pipeline.classified(spark, data_dir, INVENTORY)))
    sink = scratch_dir(spark, "dead-letters") + "/" + INVENTORY.dead_letter_topic
    dl_sink.write_batch(letters, sink, 1)
    return letters, sink


def inventory_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dead letter per rejected inventory record, exact copies included, each sent as JSON text."""
    return _inventory_letters_sent(spark, data_dir)[0]


def read_back_inventory_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory dead letters read from the start of their sink."""
    return dl_sink.read(spark, _inventory_letters_sent(spark, data_dir)[1])


def dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic and error type, with distinct log positions."""
    parts = []
    for e in ENTITIES.values():
        bad = invalid(pipeline.classified(spark, data_dir, e))
        parts.append(bad.groupBy("topic", "error_type").agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.countDistinct("partition", "offset").cast("bigint").alias("distinct_records"),
        ))
    return reduce(DataFrame.unionByName, parts)


def constraint_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid upserts that would break the target's NOT NULL or length limits; they are sent to the dead letters."""
    root, parts = scratch_dir(spark, "constraint-rejects"), []
    for e in ENTITIES.values():
        checked = with_constraint_check(valid(pipeline.classified(spark, data_dir, e)), e)
        rejected = checked.filter("constraint_rule IS NOT NULL").withColumn("error_type", F.lit(CONSTRAINT_VIOLATION))
        dl_sink.write_batch(deadletters.dead_letters(rejected), f"{root}/{e.dead_letter_topic}", 1)
        parts.append(rejected.select("topic", "partition", "offset", "error_type", F.col("constraint_rule").alias("rule")))
    return reduce(DataFrame.unionByName, parts)
