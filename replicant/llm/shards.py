"""Contiguous shards of nearly equal size in bytes.

Rows are laid out in the order of their key.  Each partition's totals give the
bytes and rows before it; with the running sums inside the partitions every
row knows its place in the whole table.  Shards are cut at equal steps of the
total size, so each is one stretch of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replicant.plans.scratch import scratch_dir


def contiguous_shards(rows: DataFrame, size: str, order: str, shards: int) -> DataFrame:
    """The rows with `shard`, from 0, and `slot`, gapless from 0 in each shard.

    A row belongs to the shard in which the middle of its bytes falls, so each
    shard is within one row of its share.  Rows of equal or null order stand
    together in any order; a null size counts as 0.  No rows give none;
    columns `shard` and `slot` are replaced.  All columns are written once,
    so pass only those that are needed.
    """
    spark, folder = rows.sparkSession, scratch_dir(rows.sparkSession, "shards")
    names = [name for name in rows.columns if name not in ("shard", "slot")]
    bytes_of, key = F.coalesce(F.col(f"`{size}`"), F.lit(0)), F.col(f"`{order}`")
    placed = rows.select(*[F.col(f"`{name}`") for name in names]).repartitionByRange(key)
    # Written once, as the bounds of a range partitioning may differ when it runs again.
    placed.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), bytes_of.alias("bytes")).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")

    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("part").agg(F.sum("bytes").alias("sum"), F.count("*").alias("count"))
    offsets = totals.select("part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rows_before"), F.sum("sum").over(Window.partitionBy()).alias("total"))
    running = Window.partitionBy("part").orderBy("row." + order, "place")

    def step(middle: Column) -> Column:
        return F.least(F.lit(shards - 1), F.floor(middle * shards / F.greatest(F.col("total"), F.lit(1)))).cast("int")

    cut = (
        stored.withColumns({"upto": F.sum("bytes").over(running.rowsBetween(Window.unboundedPreceding, 0)), "number": F.row_number().over(running)})
        .join(F.broadcast(offsets), "part")
        .select("row.*", step(F.col("bytes_before") + F.col("upto") - F.col("bytes") / 2).alias("shard"), (F.col("rows_before") + F.col("number") - 1).alias("slot"))
    )
    cut.write.parquet(f"{folder}/cut")
    cut = spark.read.parquet(f"{folder}/cut")
    # One row per shard.
    first = cut.groupBy("shard").agg(F.min("slot").alias("first slot"))
    return cut.join(F.broadcast(first), "shard").select(*[F.col(f"`{name}`") for name in names], "shard", (F.col("slot") - F.col("first slot")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of all documents by the size of their text, a checksum of each text beside it."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return contiguous_shards(docs, "size", "doc_id", 16).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
