"""Jobs that merge changes into exported tables, derive changes from them,
or audit them against the target schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.functions.parse import utc_date
from replicant.operators import encode as enc
from replicant.operators.changes import latest_per_key
from replicant.operators.integrity import cascade_deletes, constraint_violations, orphans
from replicant.operators.validate import valid
from replicant.operators.merge import apply_deletes, apply_upserts, delete_keys, upsert_rows
from replicant.plans import pipeline, tables
from replicant.plans.scratch import scratch_dir
from replicant.presets import ENTITIES, INVENTORY, PRODUCTS, WAREHOUSES


def _latest(spark: SparkSession, data_dir: str, entity) -> DataFrame:
    return latest_per_key(pipeline.changes(spark, data_dir, entity), entity.key)


def apply_product_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products export minus every key whose latest valid change is a delete."""
    target = pipeline.unique_dump(spark, data_dir, PRODUCTS)
    return apply_deletes(target, delete_keys(_latest(spark, data_dir, PRODUCTS), PRODUCTS), PRODUCTS)


def apply_product_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products export with the latest valid non-delete change per key written over it."""
    target = pipeline.unique_dump(spark, data_dir, PRODUCTS)
    return apply_upserts(target, upsert_rows(_latest(spark, data_dir, PRODUCTS), PRODUCTS), PRODUCTS)


def product_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products export as snapshot-read events ahead of every logged change."""
    return enc.snapshot_events(tables.dump(spark, data_dir, PRODUCTS), PRODUCTS)


def inventory_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory export as snapshot-read events ahead of every logged change."""
    return enc.snapshot_events(tables.dump(spark, data_dir, INVENTORY), INVENTORY)


def encode_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products export as keyed JSON change records, written to a file sink and read back."""
    records = enc.encode_changes(tables.dump(spark, data_dir, PRODUCTS).dropDuplicates([PRODUCTS.key]), PRODUCTS)
    sink = scratch_dir(spark, "encode-changes") + "/" + PRODUCTS.topic
    records.write.mode("overwrite").parquet(sink)
    return spark.read.parquet(sink)


def batch_delete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys ending each daily batch of a backfill with a delete, per entity."""
    parts = []
    for e in ENTITIES.values():
        c = pipeline.classified(spark, data_dir, e)
        ch = valid(c).select("op", e.key, "partition", "offset", utc_date("timestamp").alias("batch_date"))
        latest = latest_per_key(ch, ["batch_date", e.key])
        parts.append(latest.groupBy("batch_date").agg(F.count_if(F.col("op") == "d").cast("bigint").alias("delete_keys"))
                     .select(F.lit(e.name).alias("entity"), "batch_date", "delete_keys"))
    return reduce(DataFrame.unionByName, parts)


def replica_changes_since_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each products key labelled inserted, deleted, updated or unchanged since the export."""
    before = pipeline.unique_dump(spark, data_dir, PRODUCTS).alias("b")
    after = pipeline.replica(spark, data_dir, PRODUCTS).alias("a")
    key = PRODUCTS.key
    joined = before.join(after, F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer")
    differs = reduce(lambda x, y: x | y, [~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in
                                          [f.name for f in PRODUCTS.payload_fields]])
    change = (F.when(F.col(f"b.{key}").isNull(), F.lit("inserted"))
              .when(F.col(f"a.{key}").isNull(), F.lit("deleted"))
              .when(differs, F.lit("updated")).otherwise(F.lit("unchanged")))
    return joined.select(F.coalesce(F.col(f"b.{key}"), F.col(f"a.{key}")).alias(key), change.alias("change"))


def _parent_deletes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "product_id": delete_keys(_latest(spark, data_dir, PRODUCTS), PRODUCTS),
        "warehouse_id": delete_keys(_latest(spark, data_dir, WAREHOUSES), WAREHOUSES),
    }


def cascade_inventory_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete changes for live inventory rows whose product or warehouse is deleted."""
    children = pipeline.replica(spark, data_dir, INVENTORY)
    return cascade_deletes(children, _parent_deletes(spark, data_dir), INVENTORY)


def orphan_inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live inventory rows whose product or warehouse is not live, one row per missing parent."""
    children = pipeline.replica(spark, data_dir, INVENTORY)
    parents = {"product_id": pipeline.replica(spark, data_dir, PRODUCTS),
               "warehouse_id": pipeline.replica(spark, data_dir, WAREHOUSES)}
    return orphans(children, parents, INVENTORY)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that break the target schema's key, unique, not-null, check or length rules."""
    parts = [constraint_violations(tables.dump(spark, data_dir, e), e, tables.DUMP_TABLES[e.name])
             for e in ENTITIES.values()]
    return reduce(DataFrame.unionByName, parts)
