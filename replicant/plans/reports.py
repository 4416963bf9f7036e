"""Reports over the current replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.plans import pipeline
from replicant.presets import INVENTORY, PRODUCTS, WAREHOUSES


def current_stock_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live inventory rows and units per warehouse after the whole change log."""
    inv = pipeline.replica(spark, data_dir, INVENTORY)
    return inv.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("live_rows"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def stock_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live inventory rows and units per product across all warehouses."""
    inv = pipeline.replica(spark, data_dir, INVENTORY)
    return inv.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("warehouses"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value per warehouse at current prices, with rows that cannot be priced."""
    inv = pipeline.replica(spark, data_dir, INVENTORY).select("product_id", "warehouse_id", "quantity")
    prices = pipeline.replica(spark, data_dir, PRODUCTS).select("product_id", "price")
    priced = inv.join(prices, "product_id", "left")
    value = (F.col("quantity").cast("decimal(38,0)") * F.col("price")).cast("decimal(38,2)")
    return priced.groupBy("warehouse_id").agg(
        F.coalesce(F.sum(value), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("stock_value"),
        F.count_if(F.col("price").isNull()).cast("bigint").alias("unpriced_rows"),
    )


def enriched_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live inventory rows with their product and warehouse descriptions; missing parents give NULLs."""
    inv = pipeline.replica(spark, data_dir, INVENTORY)
    prod = pipeline.replica(spark, data_dir, PRODUCTS).select(
        "product_id", F.col("name").alias("product_name"), "category", "price",
        F.col("is_active").alias("product_active"))
    wh = pipeline.replica(spark, data_dir, WAREHOUSES).select(
        "warehouse_id", F.col("name").alias("warehouse_name"), "location",
        F.col("is_active").alias("warehouse_active"))
    return inv.join(prod, "product_id", "left").join(wh, "warehouse_id", "left").select(
        "inventory_id", "product_id", "warehouse_id", "quantity", "updated_at",
        "product_name", "category", "price", "product_active", "warehouse_name", "location", "warehouse_active")


def out_of_stock_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live inventory rows holding zero units."""
    inv = pipeline.replica(spark, data_dir, INVENTORY)
    return inv.filter(F.col("quantity") == 0).select("inventory_id", "product_id", "warehouse_id", "updated_at")


def inactive_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units still held for inactive products or in inactive warehouses, one row per reason."""
    inv = pipeline.replica(spark, data_dir, INVENTORY).filter(F.col("quantity") > 0)
    cols = ["inventory_id", "product_id", "warehouse_id", "quantity"]
    off_products = pipeline.replica(spark, data_dir, PRODUCTS).filter(F.col("is_active") == F.lit(False)).select("product_id")
    off_warehouses = pipeline.replica(spark, data_dir, WAREHOUSES).filter(F.col("is_active") == F.lit(False)).select("warehouse_id")
    a = inv.join(off_products, "product_id", "left_semi").select(F.col("inventory_id"), F.lit("inactive_product").alias("reason"), *cols[1:])
    b = inv.join(off_warehouses, "warehouse_id", "left_semi").select(F.col("inventory_id"), F.lit("inactive_warehouse").alias("reason"), *cols[1:])
    return a.unionByName(b)


def catalog_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live products, active products and price range per exact category value."""
    prod = pipeline.replica(spark, data_dir, PRODUCTS)
    return prod.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("is_active") == F.lit(True)).cast("bigint").alias("active"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
