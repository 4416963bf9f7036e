"""How far each replica lags behind what its log has received, reported by the replication itself.

Every replicated batch leaves a few figures per hour of arrival in a folder of
its own: how many records came, how many of them were valid, and the newest of
both.  A batch that runs again replaces its figures, and a restarted
replication adds to those it left, so the figures always cover the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
FIGURES = "topic string, window_start timestamp, records long, valid long, newest_received timestamp, newest_applied timestamp"


def write_figures(rows: DataFrame, root: str, folder_id: int) -> None:
    """Figures of one batch of classified records, a row per topic and UTC hour of arrival."""
    micros, applied = F.unix_micros("timestamp"), F.col("error_type").isNull()
    hourly = rows.groupBy("topic", F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS))).alias("window_start"))
    hourly.agg(
        F.count("*").alias("records"), F.count_if(applied).alias("valid"), F.max("timestamp").alias("newest_received"),
        F.max(F.when(applied, F.col("timestamp"))).alias("newest_applied"),
    ).write.mode("overwrite").parquet(f"{root}/batch_id={folder_id}")


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FIGURES).parquet(root)


def hourly_lag(figures: DataFrame) -> DataFrame:
    """Per hour with a record: the newest record received in it, the newest change applied by its end, and the seconds between.

    One row an hour is left when the hours are put in order, whatever the
    log's size.  A change is applied if it is valid, even if another change of
    its row follows it.
    """
    hours = figures.groupBy("window_start").agg(F.max("newest_received").alias("newest_received"), F.max("newest_applied").alias("_applied"))
    upto = Window.partitionBy(F.lit(0)).orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    lagged = hours.withColumn("newest_applied", F.max("_applied").over(upto)).drop("_applied")
    return lagged.withColumn("lag_seconds", (F.unix_micros("newest_received") - F.unix_micros("newest_applied")) / 1e6)
