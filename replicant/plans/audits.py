"""Jobs that audit what the consumer received on the three change logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.functions.parse import utc_date
from replicant.operators import audit
from replicant.operators.validate import valid
from replicant.plans import pipeline, tables
from replicant.presets import ENTITIES, INVENTORY, UPSERT_OPS
from replicant.sources.envelope import with_envelope


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory log with records delivered more than once kept once per position."""
    return audit.dedupe_positions(tables.log(spark, data_dir, INVENTORY))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position range, volume, copies and time range of every log partition."""
    parts = [audit.partition_summary(tables.log(spark, data_dir, e)) for e in ENTITIES.values()]
    return reduce(DataFrame.unionByName, parts)


def replayed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory payloads that appear again at later log positions."""
    return audit.replayed_payloads(pipeline.classified(spark, data_dir, INVENTORY), INVENTORY)


def message_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose message key disagrees with the key inside their images."""
    out = []
    for e in ENTITIES.values():
        log = tables.log(spark, data_dir, e)
        rows = log.select("topic", "partition", "offset", "value", audit.message_key(e).alias("message_key"))
        rows = with_envelope(rows, F.col("value").cast("string"), e, ["topic", "partition", "offset", "message_key"])
        rows = rows.select("topic", "partition", "offset", "message_key",
                           F.coalesce(F.col(f"after.{e.key}"), F.col(f"before.{e.key}")).alias("resolved_key"))
        out.append(audit.key_mismatches(rows))
    return reduce(DataFrame.unionByName, out)


def type_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory image fields present in the JSON text but lost on decoding."""
    return audit.type_mismatches(tables.log(spark, data_dir, INVENTORY), INVENTORY)


def unknown_fields_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image members the declared schemas do not know, per topic and image."""
    parts = [audit.unknown_members(tables.log(spark, data_dir, e), e) for e in ENTITIES.values()]
    return reduce(DataFrame.unionByName, parts)


def replication_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of arrival lag behind commit time, per topic."""
    parts = []
    for e in ENTITIES.values():
        v = valid(pipeline.classified(spark, data_dir, e))
        v = v.filter(F.col("op").isin(*UPSERT_OPS) & F.col("updated_at").isNotNull())
        v = v.dropDuplicates(["topic", "partition", "offset"])
        lag = (F.unix_micros("timestamp") - F.unix_micros("updated_at")) / F.lit(1_000_000.0)
        parts.append(v.select("topic", lag.alias("lag")).groupBy("topic").agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        ).select("topic", "records", F.col("_p")[0].cast("double").alias("p50"),
                 F.col("_p")[1].cast("double").alias("p95"), F.col("_p")[2].cast("double").alias("p99")))
    return reduce(DataFrame.unionByName, parts)


def distinct_keys_changed_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys changed per topic and UTC day (HyperLogLog++, 1% standard error)."""
    parts = []
    for e in ENTITIES.values():
        v = valid(pipeline.classified(spark, data_dir, e))
        parts.append(v.groupBy("topic", utc_date("timestamp").alias("day")).agg(
            F.approx_count_distinct(e.key, rsd).cast("bigint").alias("keys")))
    return reduce(DataFrame.unionByName, parts)
