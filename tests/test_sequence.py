"""Bucketed per-key neighbours agree with a plain per-key window, at every bucket edge."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from replicant.operators.sequence import with_neighbours, with_prior_max


def frame(spark, seed=7, n=400):
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        key = rnd.choice([1, 1, 1, 1, 2, 3, 4, 5])
        off = rnd.randrange(-1, 200)
        part = None if off == -1 else rnd.randrange(0, 2)
        if (key, part, off) in seen:
            continue
        seen.add((key, part, off))
        rows.append((key, part, off, rnd.choice([None, rnd.randrange(0, 50)])))
    rows += rows[:20]  # exact copies
    return spark.createDataFrame(rows, "k bigint, partition int, offset bigint, v int")


def brute(df):
    d = df.dropDuplicates(["k", "partition", "offset"])
    w = Window.partitionBy("k").orderBy(F.col("offset"), F.col("partition").asc_nulls_first())
    return d.select("k", "partition", "offset", F.lag("v").over(w).alias("pv"), F.lead("offset").over(w).alias("no"),
                    F.lag(F.lit(1)).over(w).isNotNull().alias("hp"),
                    F.max("v").over(Window.partitionBy("k").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)).alias("pm"))


def test_neighbours_match_plain_window(spark):
    df = frame(spark)
    want = {(r.k, r.partition, r.offset): (r.pv, r.no, r.hp) for r in brute(df).collect()}
    for width in (1, 3, 17, 1 << 20):
        got = with_neighbours(df, "k", ["v"], bucket_width=width).collect()
        assert len(got) == len(want)
        assert {(r.k, r.partition, r.offset): (r.prev_v, r.next_offset if r.has_next else None, r.has_prev)
                for r in got} == want


def test_prior_max_matches_plain_window(spark):
    df = frame(spark, seed=11)
    want = {(r.k, r.partition, r.offset): r.pm for r in brute(df).collect()}
    for width in (1, 5, 1 << 20):
        got = with_prior_max(df, "k", "v", "pm", bucket_width=width).collect()
        assert {(r.k, r.partition, r.offset): r.pm for r in got} == want


def test_an_equal_offset_in_another_partition_is_not_earlier(spark):
    df = spark.createDataFrame([(1, 0, 4, 9), (1, 1, 4, 3), (1, 0, 5, 1)], "k bigint, partition int, offset bigint, v int")
    assert {(r.partition, r.offset): r.pm for r in with_prior_max(df, "k", "v", "pm").collect()} == {(0, 4): None, (1, 4): None, (0, 5): 9}
