"""Approximate nearest neighbours over balanced posting lists.

A sample of the vectors is halved again and again, which gives centroids of
equally filled lists.  Every vector is then posted to the list of its nearest
centroid, and to further lists when it lies near their boundary.  Centroids are
found by a best-first walk over a graph of neighbouring centroids, which fits
in memory.  A query looks through the lists whose centroids are at most a
given ratio farther than the nearest one.

Equal vectors are posted once, with as many of their smallest ids as an answer
can name, so a vector that fills a third of the table costs as much as any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replicant.plans.scratch import scratch_dir

# The index is fitted on at most SAMPLE vectors: PER_LIST of them for each list, fewer where the table needs more lists than
# SAMPLE / PER_LIST, but FEWEST at least.
SAMPLE, PER_LIST, FEWEST = 65_536, 16, 4
LIST_SIZE = 128  # distinct vectors that a list should hold
# A vector is posted to at most COPIES lists up to this ratio of the distance to its nearest centroid.
COPIES, NEAR = 4, 1.08
# A query looks through at most PROBES lists, or this share of all lists if that is more, up to this ratio.
PROBES, PROBED, FAR = 96, 1 / 16, 1.35
WALK = 32  # centroids that a walk keeps in view, at least; with fewer it often ends beside the nearest one
BLOCK = 2048  # vectors of one list that one task compares at a time


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Unit centroids of equal groups, made by halving along the line between two opposite means."""
    groups = [np.arange(len(vectors))]
    while len(groups) < lists and max(map(len, groups)) > 1:
        halves = []
        for group in groups:
            if len(group) < 2:
                halves.append(group)
                continue
            own = vectors[group]
            line = own[np.argmin(own @ own.mean(axis=0))] - own.mean(axis=0)
            for _ in range(4):
                above = own @ line > np.median(own @ line)
                if above.all() or not above.any():
                    break
                line = own[above].mean(axis=0) - own[~above].mean(axis=0)
            order = np.argsort(own @ line, kind="stable")
            halves += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
        groups = halves
    means = np.stack([vectors[group].mean(axis=0) for group in groups])
    return unit(np.where(np.linalg.norm(means, axis=1, keepdims=True) > 1e-9, means, vectors[[group[0] for group in groups]]))


class CentroidGraph:
    """Centroids, each with links to its nearest ones and a few far ones."""

    LINKS, ENTRIES = 16, 32

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        count = len(centroids)
        near = [np.argsort(-(self.centroids[at : at + 1024] @ self.centroids.T), axis=1)[:, 1 : self.LINKS + 1] for at in range(0, count, 1024)]
        far = np.random.default_rng(7).integers(0, count, (count, 4))
        self.links = np.concatenate([np.concatenate(near), far], axis=1)
        self.entries = np.unique(np.linspace(0, count - 1, self.ENTRIES).astype(np.int64))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the `width` nearest centroids of unit vectors and their distances, nearest first."""
        found = [self._walk(vectors[at : at + 256].astype(np.float32), max(width, WALK)) for at in range(0, len(vectors), 256)]
        return tuple(np.concatenate(part)[:, :width] for part in zip(*found, strict=True))

    def _walk(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        width = min(width, len(self.centroids))
        rows = np.arange(len(vectors))[:, None]
        score = np.full((len(vectors), len(self.centroids)), -np.inf, np.float32)
        score[:, self.entries] = vectors @ self.centroids[self.entries].T
        opened = np.zeros(score.shape, bool)
        while True:
            best = np.argpartition(-score, width - 1, axis=1)[:, :width]
            # The best centroids whose links have not been followed yet are next.
            waiting = np.where(opened[rows, best], -np.inf, score[rows, best])
            step = np.take_along_axis(best, np.argsort(-waiting, axis=1)[:, :8], axis=1)
            fresh = ~opened[rows, step] & np.isfinite(score[rows, step])
            if not fresh.any():
                break
            opened[rows, step] = True
            row, turn = np.nonzero(fresh)
            new = np.unique((row[:, None] * len(self.centroids) + self.links[step[row, turn]]).ravel())
            new = new[np.isneginf(score.ravel()[new])]
            row, centroid = np.divmod(new, len(self.centroids))
            score[row, centroid] = np.einsum("ij,ij->i", vectors[row], self.centroids[centroid])
        order = np.take_along_axis(best, np.argsort(-score[rows, best], axis=1, kind="stable"), axis=1)
        return order, np.sqrt(np.maximum(2 - 2 * score[rows, order], 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def posted(rows: DataFrame, graph: CentroidGraph, width: int, ratio: float) -> DataFrame:
    """rows (doc, vector) once for each list whose centroid is near enough, with its number in `list`."""
    shared = rows.sparkSession.sparkContext.broadcast(graph)  # at most SAMPLE / FEWEST centroids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            lists, distances = shared.value.nearest(unit(matrix(batch.column(1))), width)
            row, turn = np.nonzero(distances <= ratio * distances[:, :1] + 1e-6)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(lists[row, turn].astype(np.int32))], names=["doc", "vector", "list"])

    return rows.select("doc", "vector").mapInArrow(run, "doc long, vector array<double>, list int")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", exact: bool = False) -> DataFrame:
    """query_id, rank, vec_id and score: about the k nearest other rows of each row whose key is in queries.

    With ``exact`` every query is compared with every vector, block by block.

    Nearness is the cosine in double precision; ties go to the smaller key.
    Rows whose vector is null, zero, of another length than most, or holds a
    null or non-finite component take no part, nor do null keys.  Repeated
    rows count once; of a key with several vectors one counts, the same in
    every run.
    Other columns are not read.
    """
    spark, folder = vectors.sparkSession, scratch_dir(vectors.sparkSession, "vector-search")
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).filter("id IS NOT NULL")
    rows = rows.filter("forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")
    # Keys with several vectors, of which there should be few.
    digest = F.xxhash64("vector")
    rows.select("id", digest.alias("digest")).groupBy("id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).filter("least <> most").drop("most").write.parquet(f"{folder}/ambiguous")
    rows = rows.join(spark.read.parquet(f"{folder}/ambiguous"), "id", "left").filter(F.coalesce(digest == F.col("least"), F.lit(True))).select("id", "vector")
    # Distinct vectors, each with its k + 1 smallest ids; `doc` is the smallest.
    turn = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.withColumn("turn", turn).filter(F.col("turn") <= k + 1).groupBy("vector").agg(F.min("id").alias("doc"), F.collect_set("id").alias("ids"))
    distinct.withColumn("length", F.size("vector")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    usual = distinct.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], empty)
    distinct, count = distinct.filter(F.col("length") == usual["length"]), usual["count"]

    lists = 1 if exact else min(SAMPLE // FEWEST, max(1, count // LIST_SIZE))
    sample = distinct.select("vector").sample(min(1.0, 1.2 * lists * PER_LIST / count), seed=7).limit(SAMPLE).toArrow()
    if not sample.num_rows:
        sample = distinct.select("vector").limit(SAMPLE // PER_LIST).toArrow()
    graph = CentroidGraph(balanced_centroids(unit(matrix(sample.column(0).combine_chunks())), lists))

    asked = rows.join(queries.select(F.col(f"`{key}`").cast("long").alias("id")).distinct(), "id")
    asked = asked.join(distinct.select("vector", "doc"), "vector").select("id", "doc").distinct()
    asked.write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")
    posted(distinct, graph, COPIES, NEAR).write.parquet(f"{folder}/postings")
    posted(distinct.join(asked.select("doc").distinct(), "doc", "left_semi"), graph, max(PROBES, int(lists * PROBED)), FAR).write.parquet(f"{folder}/probes")
    postings, probes = (spark.read.parquet(f"{folder}/{name}") for name in ("postings", "probes"))

    # Long lists are cut into blocks, and every block of postings meets every block of queries of its list.
    sizes = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("posting_blocks")).join(probes.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "list")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(F.broadcast(sizes), "list").select("doc", "vector", "list", F.pmod(F.xxhash64("doc"), own).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def compare(questions: pa.Table, answers: pa.Table) -> pa.Table:
        if not questions.num_rows or not answers.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "doc": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asking, found = (unit(matrix(side.column("vector").combine_chunks())) for side in (questions, answers))
        ids, score = answers.column("doc").to_numpy(), asking @ found.T
        # All that tie with the last of the k + 1 best stay.
        most = min(k + 1, len(ids))
        row, column = np.nonzero(score >= -np.partition(-score, most - 1, axis=1)[:, most - 1 : most])
        return pa.table({"query": questions.column("doc").to_numpy()[row], "doc": ids[column], "score": score[row, column]})

    blocks = ["list", "posting_blocks", "query_blocks"]
    pairs = dealt(probes, "query_blocks", "posting_blocks").groupBy(blocks).cogroup(dealt(postings, "posting_blocks", "query_blocks").groupBy(blocks)).applyInArrow(compare, "query long, doc long, score double")
    pairs = pairs.groupBy("query", "doc").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    pairs = pairs.withColumn("turn", F.row_number().over(best)).filter(F.col("turn") <= k + 1)
    # From vectors back to rows: each query row leaves itself out.
    named = pairs.join(distinct.select("doc", "ids"), "doc").select("query", "score", F.explode("ids").alias("vec_id"))
    answers = asked.join(named, asked["doc"] == named["query"]).filter(F.col("id") != F.col("vec_id"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select(F.col("id").alias("query_id"), "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5)
