"""Per-key sequence operators that stay balanced on hot keys.

History queries need, for every change, the previous or next change of the
same key in log order, or a running maximum over earlier changes.  A plain
window partitioned by key sorts all of a key's changes in one task, and one
key may hold a large share of a log.  These operators window by key and an
offset bucket instead, so no group exceeds ``bucket_width`` positions, and
settle the bucket edges afterwards:

* for neighbours, a second window per key over only the first and last
  change of each bucket; both windows read the same shuffle of the input;
* for a running maximum, a window over one row per bucket, joined back.

Order is (offset, partition), matching the replica's rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def _bucket(width: int) -> Column:
    return F.floor(F.col("offset") / F.lit(width)).cast("bigint")


def _order() -> list[Column]:
    return [F.col("offset").asc(), F.col("partition").asc_nulls_first()]


def bucketed(df: DataFrame, key: str, bucket_width: int = DEFAULT_BUCKET_WIDTH,
             distinct_positions: bool = True) -> DataFrame:
    """Add the offset bucket ``_b`` and hash-partition on (key, bucket).

    With ``distinct_positions`` exact copies (same key and position) are
    dropped on the same partitioning, so later windows need no new shuffle.
    """
    out = df.withColumn("_b", _bucket(bucket_width)).repartition(key, "_b")
    if distinct_positions:
        out = out.dropDuplicates([key, "_b", "partition", "offset"])
    return out


def with_neighbours(df: DataFrame, key: str, columns: list[str], previous: bool = True,
                    following: bool = True, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    distinct_positions: bool = True) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each column, plus ``has_prev`` / ``has_next``.

    ``df`` must hold ``offset`` and ``partition`` and a non-NULL key.  Exact
    copies (same key and position) count once.  ``offset`` and ``partition`` are always among the
    carried columns.
    """
    carried = list(dict.fromkeys(["offset", "partition", *columns]))
    w = Window.partitionBy(key, "_b").orderBy(*_order())
    base = (bucketed(df, key, bucket_width, distinct_positions)
              .withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
              .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    for c in carried:
        if previous:
            base = base.withColumn(f"_in_prev_{c}", F.lag(c).over(w))
        if following:
            base = base.withColumn(f"_in_next_{c}", F.lead(c).over(w))

    across = Window.partitionBy(key).orderBy(*_order())

    def resolved(rows: DataFrame, edges: bool) -> DataFrame:
        """Neighbours of rows; for the edges of buckets, those in the next bucket too."""
        out = [F.col(c) for c in df.columns]
        for wanted, side, edge, beside in ((previous, "prev", "_first", F.lag), (following, "next", "_last", F.lead)):
            if wanted:
                has = F.when(F.col(edge), beside(F.lit(1)).over(across).isNotNull()).otherwise(F.lit(True)) if edges else F.lit(True)
                out.append(has.alias(f"has_{side}"))
                inside = {c: F.col(f"_in_{side}_{c}") for c in carried}
                out += [(F.when(F.col(edge), beside(c).over(across)).otherwise(inside[c]) if edges else inside[c]).alias(f"{side}_{c}")
                        for c in carried]
        return rows.select(*out)
    on_edge = F.col("_first") | F.col("_last")
    return resolved(base.filter(on_edge), True).unionByName(resolved(base.filter(~on_edge), False))


def with_prior_max(df: DataFrame, key: str, column: str, alias: str,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH, distinct_positions: bool = True) -> DataFrame:
    """Add ``alias``: the greatest ``column`` over the key's lower offsets (NULL if none).

    Equal offsets in other partitions do not count as earlier.
    """
    w = Window.partitionBy(key, "_b").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    base = bucketed(df, key, bucket_width, distinct_positions).withColumn("_in_max", F.max(column).over(w))
    per_bucket = base.groupBy(key, "_b").agg(F.max(column).alias("_bucket_max"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", F.max("_bucket_max").over(wb).alias("_carry"))
    joined = base.join(carry, [key, "_b"])
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("_in_max", "_carry").alias(alias))


def with_later_sum(df: DataFrame, key: str, column: str, alias: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``alias``: the sum of ``column`` over the key's later positions (0 if none); positions are distinct."""
    w = Window.partitionBy(key, "_b").orderBy(*_order()).rowsBetween(1, Window.unboundedFollowing)
    base = bucketed(df, key, bucket_width, distinct_positions=False).withColumn("_in_sum", F.sum(column).over(w))
    per_bucket = base.groupBy(key, "_b").agg(F.sum(column).alias("_bucket_sum"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    carry = per_bucket.select(key, "_b", F.sum("_bucket_sum").over(wb).alias("_carry"))
    total = F.coalesce("_in_sum", F.lit(0)) + F.coalesce("_carry", F.lit(0))
    return base.join(carry, [key, "_b"]).select(*[F.col(c) for c in df.columns], total.alias(alias))
