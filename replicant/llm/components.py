"""Connected components of a large graph by alternating star contractions.

Only edges and one minimum per node are shuffled, never a node's list of
neighbours.  The few nodes that hold a good part of all edges send their
minimum to every task instead, so no task gathers their edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A node with more than this fraction of the edges is a busy one; at most twice as many nodes as its inverse are.
BUSY = 1 / 1000


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))


def with_least(edges: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Edges (a, b) with the `least` value of a; those of busy nodes, by their number of links, are dealt by b.

    The key that deals them may equal another node's number, which changes
    nothing, as the minimum already known comes first.
    """
    busy = F.broadcast(least.filter(F.col("links") > BUSY * total).select("a", F.col("least").alias("known")))
    dealt = F.when(F.col("known").isNotNull(), F.xxhash64("b")).otherwise(F.col("a"))
    rest = least.select(F.col("a").alias("dealt"), "least")
    return edges.join(busy, "a", "left").withColumn("dealt", dealt).join(rest, "dealt", "left").select("a", "b", F.coalesce("known", "least").alias("least"))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour, or itself."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    return with_least(both.filter("b > a"), _least(both), total).select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = _least(edges)
    return with_least(edges, least, total).select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").union(least.select("a", "least"))


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    edges has two integer columns in any order of ends; loops, repeated edges
    and edges with a null end have no effect.  Each half of a round is written to
    the given new folder, which cuts its lineage.
    """
    spark = edges.sparkSession

    def written(edges: DataFrame, name: str) -> DataFrame:
        edges.write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    first, second = (F.col(f"`{name}`") for name in edges.columns[:2])
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).filter("a > b")
    state, number = None, 0
    while True:
        edges = written(edges.distinct(), f"{number}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state, number = now, number + 1
        edges = _small_star(written(_large_star(edges, now[0]), f"{number}-large"), now[0])
