"""Jobs on the replicas as they stood at past instants: orphans over time, and a reporting schema of daily stock."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.functions.parse import utc_date
from replicant.operators.changes import dump_changes
from replicant.operators.integrity import singular
from replicant.operators.timeline import BEGINNING, absences, effective, instant, overlaps, periods
from replicant.operators.validate import valid
from replicant.plans import pipeline, tables
from replicant.plans.scratch import scratch_dir
from replicant.presets import ENTITIES, INVENTORY, PRODUCTS, WAREHOUSES


def _states(spark: SparkSession, data_dir: str, entity: Entity, folder: str) -> DataFrame:
    """All states of an entity's rows over time, written once as several steps read them."""
    logged = valid(pipeline.classified(spark, data_dir, entity)).select(
        "op", *[F.col(f.name).cast(f.stored_type).alias(f.name) for f in entity.fields], "partition", "offset", "timestamp")
    exported = dump_changes(tables.dump(spark, data_dir, entity), entity).withColumn("timestamp", F.lit(None).cast("timestamp"))
    columns = ["op", *[f.name for f in entity.payload_fields]]
    effective(exported.unionByName(logged), entity.key, columns).write.parquet(f"{folder}/{entity.name}")
    return spark.read.parquet(f"{folder}/{entity.name}")


def orphan_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a live inventory row named a product or warehouse that was not live."""
    folder, parts = scratch_dir(spark, "orphan-periods"), []
    rows = _states(spark, data_dir, INVENTORY, folder)
    bounds = rows.filter(F.col("since") > BEGINNING).agg(F.min("since"), F.max("since")).first()
    for key in INVENTORY.foreign_keys:
        parents = _states(spark, data_dir, ENTITIES[key.parent], folder)
        named = rows.select(INVENTORY.key, "since", F.when(F.col("op") != "d", F.col(key.column)).alias(key.parent_key))
        spans = periods(named, INVENTORY.key, [key.parent_key]).filter(F.col(key.parent_key).isNotNull()).drop("is_first")
        unknown = spans.join(parents.select(key.parent_key).distinct(), key.parent_key, "left_anti")
        found = overlaps(spans, absences(parents, key.parent_key), key.parent_key, bounds[0] or 0, bounds[1] or 0).unionByName(unknown)
        parts.append(found.select(INVENTORY.key, F.lit(singular(key.parent)).alias("missing"), F.col(key.parent_key).alias("parent_id"),
                                  instant("since").alias("started_at"), instant("until").alias("ended_at")))
    return reduce(DataFrame.unionByName, parts)


def _versions(states: DataFrame, entity: Entity, columns: list[str]) -> DataFrame:
    """Live versions of an entity's rows: key, version (when it took effect), until, and the columns."""
    spans = periods(states.withColumn("_version", F.col("since")), entity.key, ["_version", "op", *columns])
    return spans.filter("op <> 'd'").select(entity.key, F.col("since").alias("version"), "until", *columns)


def _on_days(versions: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Each version once for every day at whose end it was in force."""
    start = F.coalesce(F.greatest(utc_date(instant("version")), first_day), first_day)
    end = F.coalesce(F.least(F.date_sub(utc_date(instant("until")), 1), last_day), last_day)
    return versions.filter(start <= end).withColumn("day", F.explode(F.sequence(start, end))).drop("until")


def stock_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stock with the descriptions and prices of each day.

    Writes three tables: product and warehouse versions, and daily facts that
    name the version of each live parent in force at the day's end.  Returns
    the facts joined with both.
    """
    folder = scratch_dir(spark, "stock-star")
    days = tables.log(spark, data_dir, INVENTORY).agg(F.min(utc_date("timestamp")), F.max(utc_date("timestamp"))).first()
    first_day, last_day = (F.lit(day).cast("date") for day in days)
    described = {PRODUCTS: ["name", "category", "price"], WAREHOUSES: ["name", "location"]}
    facts = _versions(_states(spark, data_dir, INVENTORY, f"{folder}/states"), INVENTORY, ["product_id", "warehouse_id", "quantity"])
    facts = _on_days(facts, first_day, last_day).drop("version")
    for entity, columns in described.items():
        _versions(_states(spark, data_dir, entity, f"{folder}/states"), entity, columns).write.parquet(f"{folder}/{entity.name}")
        versions = spark.read.parquet(f"{folder}/{entity.name}").select(entity.key, "version", "until")
        in_force = _on_days(versions, first_day, last_day).withColumnRenamed("version", f"{singular(entity.name)}_version")
        facts = facts.join(in_force, [entity.key, "day"], "left")
    facts.write.parquet(f"{folder}/daily_stock")
    facts = spark.read.parquet(f"{folder}/daily_stock")
    for entity, columns in described.items():
        name = singular(entity.name)
        versions = spark.read.parquet(f"{folder}/{entity.name}").select(
            entity.key, F.col("version").alias(f"{name}_version"), *[F.col(c).alias(f"{name}_name" if c == "name" else c) for c in columns])
        facts = facts.join(versions, [entity.key, f"{name}_version"], "left")
    return facts.select("day", "inventory_id", "product_id", "warehouse_id", "quantity", "product_name", "category", "price", "warehouse_name", "location",
                        (F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("stock_value"))
