"""Layout of a data folder: one Parquet table per log and per export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replicant.entity import Entity
from replicant.sources.logs import read_dump, read_log

# Table names of each entity's change log and export in a data folder.
LOG_TABLES = {"products": "product_log", "warehouses": "warehouse_log", "inventory": "inventory_log"}
DUMP_TABLES = {"products": "product_dump", "warehouses": "warehouse_dump", "inventory": "inventory_dump"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def log_path(data_dir: str, entity: Entity) -> str:
    return table_path(data_dir, LOG_TABLES[entity.name])


def dump_path(data_dir: str, entity: Entity) -> str:
    return table_path(data_dir, DUMP_TABLES[entity.name])


def log(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_log(spark, log_path(data_dir, entity))


def dump(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_dump(spark, dump_path(data_dir, entity), entity)
