"""Live views of change-feed activity: hourly change counts and reject shares.

Both are streaming aggregations over tumbling one-hour windows of the log
timestamp, written in update mode through ``foreachBatch``: each batch
stores the window rows it changed in its own folder, and the current view
is the newest row per window.  No watermark drops late records: the state is
a row per topic, hour and op, or a bitmap of 4 KB per 32,768 log positions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

def _hour(ts: str = "timestamp"):
    return F.window(ts, "1 hour")


# What a row of valid_positions_per_hour is counted by.
POSITION_KEYS = ["topic", "partition", "window_start", "op", "bucket"]


def valid_positions_per_hour(classified: DataFrame) -> DataFrame:
    """The log positions of valid records by topic, partition, op and hour of arrival, as bitmaps.

    A copy sets a bit that is set already, so copies count once and a record
    counts however late it arrives, without a memory of single records.
    """
    rows = classified.filter(F.col("error_type").isNull())
    bucket = F.bitmap_bucket_number("offset").alias("bucket")
    positions = F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("positions")
    return rows.groupBy("topic", "partition", _hour().alias("w"), "op", bucket).agg(positions).select(
        "topic", "partition", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "bucket", "positions")


def changes_per_hour(view: DataFrame) -> DataFrame:
    """Distinct valid records per topic, op and hour, from the rows of valid_positions_per_hour."""
    return view.groupBy("topic", "window_start", "window_end", "op").agg(F.sum(F.bitmap_count("positions")).alias("changes"))


def reject_share_per_hour(classified: DataFrame) -> DataFrame:
    """Received and rejected records per topic and hour of arrival, copies included."""
    agg = classified.groupBy("topic", _hour().alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("error_type").isNotNull()).cast("bigint").alias("invalid"),
    )
    return agg.select("topic", F.col("w.start").alias("window_start"), "records", "invalid",
                      (F.col("invalid") / F.col("records")).cast("double").alias("invalid_share"))


def start_view(view: DataFrame, root: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Keep a view's changed rows, batch by batch, under ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{root}/batch_id={batch_id}")
    writer = view.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_view(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest row of every view key over all batches."""
    rows = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_batch", "batch_id")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
