"""Jobs over the version history of the inventory and products logs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replicant.functions.parse import utc_date
from replicant.operators import history as hist
from replicant.operators.changes import flatten, latest_per_key
from replicant.operators.sequence import with_prior_max
from replicant.operators.validate import classify, valid
from replicant.plans import pipeline, tables
from replicant.presets import INVENTORY, PRODUCTS, UPSERT_OPS, WAREHOUSES
from replicant.functions.parse import safe_timestamp
from replicant.sources.envelope import decode_envelope

DEFAULT_INSTANT = datetime(2026, 3, 8, tzinfo=timezone.utc)


def _inventory_changes_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flat inventory changes plus arrival time and the before image's compared values."""
    c = valid(pipeline.classified(spark, data_dir, INVENTORY))
    return c.select(
        "op", *[F.col(f.name).cast(f.stored_type).alias(f.name) for f in INVENTORY.fields],
        "partition", "offset", "timestamp",
        F.col("before").isNotNull().alias("has_before"),
        F.col("before.quantity").alias("before_quantity"),
        safe_timestamp(F.col("before.updated_at")).alias("before_updated_at"),
    )


_EXTRA = {"timestamp": "timestamp", "has_before": "boolean", "before_quantity": "int", "before_updated_at": "timestamp"}


def _inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = hist.export_versions(tables.dump(spark, data_dir, INVENTORY), INVENTORY, _EXTRA).unionByName(
        _inventory_changes_with_lineage(spark, data_dir))
    return hist.change_history(versions, INVENTORY)


def inventory_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every inventory row with its validity range in log positions."""
    h = _inventory_history(spark, data_dir)
    return h.select(
        "inventory_id", F.col("offset").alias("version_offset"), "op", "product_id", "warehouse_id",
        "quantity", "updated_at", F.when(F.col("has_next"), F.col("next_offset")).alias("next_offset"),
        "is_current",
    )


def lost_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged inventory updates and deletes whose before image disagrees with the previous version."""
    h = _inventory_history(spark, data_dir)
    return hist.lost_changes(h, INVENTORY, ["quantity", "updated_at"])


def quantity_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units into and out of each warehouse per UTC day, from successive inventory versions."""
    d = hist.quantity_deltas(_inventory_history(spark, data_dir))
    return d.groupBy("warehouse_id", utc_date("timestamp").alias("day")).agg(
        F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0))).cast("bigint").alias("units_in"),
        F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0))).cast("bigint").alias("units_out"),
    )


def point_in_time_inventory(spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_INSTANT) -> DataFrame:
    """The inventory replica as it stood at ``instant``: export plus records received before it."""
    log = tables.log(spark, data_dir, INVENTORY).filter(F.col("timestamp") < F.lit(instant))
    changes = flatten(valid(classify(decode_envelope(log, INVENTORY), INVENTORY)), INVENTORY)
    return pipeline.replica_from(tables.dump(spark, data_dir, INVENTORY), changes, INVENTORY)


def daily_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day live rows and units per warehouse for every day of the inventory log."""
    log = tables.log(spark, data_dir, INVENTORY)
    bounds = log.agg(F.min(utc_date("timestamp")).alias("a"), F.max(utc_date("timestamp")).alias("b")).first()
    changes = _inventory_changes_with_lineage(spark, data_dir).withColumn("day", utc_date("timestamp"))
    if bounds["a"] is None:
        return spark.createDataFrame([], "day date, warehouse_id bigint, live_rows bigint, total_quantity bigint")
    levels = hist.daily_levels(tables.dump(spark, data_dir, INVENTORY), changes, INVENTORY, bounds["a"], bounds["b"])
    return levels.select("day", "warehouse_id", "live_rows", "total_quantity")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product's price changed in the log, and its logged price range."""
    return hist.price_changes(tables.dump(spark, data_dir, PRODUCTS), pipeline.changes(spark, data_dir, PRODUCTS), PRODUCTS)


def revived_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory keys deleted and later written again."""
    return hist.revived_keys(pipeline.changes(spark, data_dir, INVENTORY), INVENTORY)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid inventory upserts older, by updated_at, than an earlier-positioned upsert of the key."""
    ch = pipeline.changes(spark, data_dir, INVENTORY)
    ups = ch.filter(F.col("op").isin(*UPSERT_OPS) & F.col("updated_at").isNotNull()).select(
        "inventory_id", "partition", "offset", "updated_at")
    flagged = with_prior_max(ups, "inventory_id", "updated_at", "prior_max").filter(F.col("updated_at") < F.col("prior_max"))
    latest = latest_per_key(ch, "inventory_id").select("inventory_id", "partition", "offset", F.lit(True).alias("_l"))
    out = flagged.join(latest, ["inventory_id", "partition", "offset"], "left")
    return out.select("inventory_id", "partition", "offset", "updated_at", "prior_max",
                      F.coalesce("_l", F.lit(False)).alias("is_latest"))


def parent_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long inventory changes named products that had not yet arrived."""
    pc = valid(pipeline.classified(spark, data_dir, PRODUCTS)).filter(F.col("op").isin(*UPSERT_OPS))
    first = pc.groupBy("product_id").agg(F.min(F.struct("offset", "partition", "timestamp")).alias("_f"))
    known = tables.dump(spark, data_dir, PRODUCTS).select("product_id")
    parents = first.join(known, "product_id", "left_anti").select("product_id", F.col("_f.timestamp").alias("parent_at"))
    ic = valid(pipeline.classified(spark, data_dir, INVENTORY)).filter(F.col("op").isin(*UPSERT_OPS)).select(
        "product_id", "partition", "offset", "timestamp")
    early = ic.join(parents, "product_id").filter(F.col("timestamp") < F.col("parent_at"))
    agg = early.groupBy("product_id", "parent_at").agg(
        F.countDistinct("partition", "offset").cast("bigint").alias("early_changes"),
        F.min("timestamp").alias("first_child_at"),
    )
    gap = F.floor((F.unix_micros("parent_at") - F.unix_micros("first_child_at")) / F.lit(1_000_000)).cast("bigint")
    return agg.select("product_id", "early_changes", "first_child_at", "parent_at", gap.alias("gap_seconds"))


def top_changed_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The inventory keys with the most valid changes (distinct positions), ranked."""
    ch = pipeline.changes(spark, data_dir, INVENTORY)
    counts = ch.groupBy("inventory_id").agg(F.countDistinct("partition", "offset").cast("bigint").alias("changes"))
    best = counts.orderBy(F.col("changes").desc(), F.col("inventory_id").asc()).limit(top)
    w = Window.orderBy(F.col("changes").desc(), F.col("inventory_id").asc())
    return best.select("inventory_id", "changes", F.row_number().over(w).cast("int").alias("rank"))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an inventory row held no units."""
    return hist.stockouts(_inventory_history(spark, data_dir), INVENTORY)


def warehouse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every warehouse, and whether it overwrote newer data."""
    logged = pipeline.changes(spark, data_dir, WAREHOUSES)
    versions = hist.export_versions(tables.dump(spark, data_dir, WAREHOUSES), WAREHOUSES).withColumn("partition", F.lit(-1)).unionByName(logged)
    # The export's row and deletes have no say in what is newest.
    dated = F.when((F.col("offset") >= 0) & F.col("op").isin(*UPSERT_OPS), F.col("updated_at"))
    with_max = with_prior_max(versions.withColumn("_dated", dated), WAREHOUSES.key, "_dated", "prior_max")
    history = hist.change_history(with_max, WAREHOUSES)
    payload = [F.when(F.col("op") != "d", F.col(f.name)).alias(f.name) for f in WAREHOUSES.payload_fields]
    return history.select(
        WAREHOUSES.key, "partition", F.col("offset").alias("version_offset"), "op", *payload,
        F.when(F.col("has_next"), F.col("next_offset")).alias("next_offset"), "is_current", "prior_max",
        F.coalesce(F.col("_dated") < F.col("prior_max"), F.lit(False)).alias("is_stale"))


def stock_movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged inventory change as a movement of stock, valued at the price in force when it arrived."""
    moved = _inventory_history(spark, data_dir).filter("offset >= 0").select(
        "inventory_id", "partition", "offset", "timestamp", "product_id", "warehouse_id", hist.units_moved().alias("delta"))
    prices = valid(pipeline.classified(spark, data_dir, PRODUCTS)).select("product_id", "partition", "offset", "timestamp", "op", "price")
    ledger = hist.priced(moved, prices, tables.dump(spark, data_dir, PRODUCTS))
    return ledger.withColumnRenamed("timestamp", "moved_at").withColumn("value", (F.col("delta") * F.col("price")).cast("decimal(38,2)"))


def fifo_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipts that current stock came from, first in, first out, with the units left and what they were worth on arrival."""
    bought = stock_movement_ledger(spark, data_dir).filter("delta > 0").select(
        "inventory_id", "partition", "offset", F.col("moved_at").alias("received_at"), "delta", "price")
    prices = pipeline.unique_dump(spark, data_dir, PRODUCTS).select("product_id", "price")
    exported = pipeline.unique_dump(spark, data_dir, INVENTORY).filter("quantity > 0").join(prices, "product_id", "left")
    opening = exported.select("inventory_id", F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"),
                              F.lit(None).cast("timestamp").alias("received_at"), F.col("quantity").cast("long").alias("delta"), "price")
    left = hist.units_left(bought.unionByName(opening), pipeline.replica(spark, data_dir, INVENTORY), INVENTORY)
    return left.select("inventory_id", "partition", "offset", "product_id", "warehouse_id", "received_at", "units_left", "price",
                       (F.col("units_left") * F.col("price")).cast("decimal(38,2)").alias("value"))
