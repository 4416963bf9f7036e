"""Replicated rows as they stood at each instant, by the records received until then.

Of a key's records received by an instant, the one at the highest log position
decides its state.  A record that arrives late, below one that came before it,
never takes effect.  All ordering is by key and stretches of time, so a busy key
is no single task's burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replicant.functions.parse import DAY_MICROS
from replicant.operators.sequence import with_neighbours, with_prior_max

# When exported rows took effect: before every record.
BEGINNING = -(1 << 62)
# Absences of one parent that a stretch of its timeline should hold.
PER_STRETCH = 4


def effective(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """key, since and columns of every change that took effect on arrival.

    ``changes`` has a timestamp, NULL for rows of an export, and a log
    position.  ``since`` is in microseconds, BEGINNING for exported rows.
    """
    position = F.struct("offset", F.coalesce("partition", F.lit(-1)).alias("partition"), *columns)
    arrivals = changes.groupBy(key, F.coalesce(F.unix_micros("timestamp"), F.lit(BEGINNING)).alias("_at")).agg(F.max(position).alias("_change"))
    arrivals = arrivals.select(key, F.col("_at").alias("offset"), F.lit(0).alias("partition"), "_change")
    ranked = with_prior_max(arrivals, key, "_change", "_best", bucket_width=DAY_MICROS, distinct_positions=False)
    first = F.col("_best").isNull() | (F.col("_change") > F.col("_best"))
    return ranked.filter(first).select(key, F.col("offset").alias("since"), *[F.col(f"_change.{c}").alias(c) for c in columns])


def periods(states: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Unbroken periods in which the columns of a key stayed the same: since, until (NULL if it lasts) and is_first."""
    rows = states.select(key, F.col("since").alias("offset"), F.lit(0).alias("partition"), F.struct(*columns).alias("_state"))
    seen = with_neighbours(rows, key, ["_state"], following=False, bucket_width=DAY_MICROS, distinct_positions=False)
    changed = seen.filter(~F.col("has_prev") | ~F.col("_state").eqNullSafe(F.col("prev__state")))
    starts = changed.select(key, "offset", "partition", "_state", (~F.col("has_prev")).alias("is_first"))
    spans = with_neighbours(starts, key, [], previous=False, bucket_width=DAY_MICROS, distinct_positions=False)
    return spans.select(key, F.col("offset").alias("since"), F.when(F.col("has_next"), F.col("next_offset")).alias("until"), "is_first", "_state.*")


def absences(states: DataFrame, key: str) -> DataFrame:
    """Periods (key, since, until) in which a key that is known at some time was not live."""
    spans = periods(states.select(key, "since", (F.col("op") != "d").alias("live")), key, ["live"])
    since = F.when(F.col("is_first"), F.lit(BEGINNING)).otherwise(F.col("since"))
    gone = F.when(~F.col("live"), F.struct(since.alias("since"), F.col("until")))
    before = F.when(F.col("live") & F.col("is_first") & (F.col("since") > BEGINNING), F.struct(F.lit(BEGINNING).alias("since"), F.col("since").alias("until")))
    return spans.select(key, F.explode(F.array_compact(F.array(gone, before))).alias("_gone")).select(key, "_gone.*")


def overlaps(spans: DataFrame, absent: DataFrame, key: str, earliest: int, latest: int) -> DataFrame:
    """Each span cut to every absence of its key that it meets; other columns of spans are kept.

    A key with many absences has its timeline, which runs from earliest to
    latest, cut into as many stretches as leave a few absences in each.  Spans
    meet only the absences of their own stretches, so the work grows with the
    overlaps found.
    """
    def stretch(time: Column) -> Column:
        share = (time - F.lit(earliest)) / F.lit(max(1, latest - earliest))
        return F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (F.col("_stretches") - 1)).cast("long")

    def cut(side: DataFrame) -> DataFrame:
        last = F.when(F.col("until").isNull(), F.col("_stretches") - 1).otherwise(stretch(F.col("until")))
        return side.withColumn("_stretch", F.explode(F.sequence(stretch(F.col("since")), last)))

    counts = absent.groupBy(key).agg(F.ceil(F.count("*") / PER_STRETCH).alias("_stretches"))
    mine = cut(spans.join(counts, key))
    theirs = cut(absent.join(counts, key)).select(key, "_stretch", F.col("since").alias("_since"), F.col("until").alias("_until"))
    start = F.greatest("since", "_since")
    meet = (F.col("_until").isNull() | (F.col("since") < F.col("_until"))) & (F.col("until").isNull() | (F.col("_since") < F.col("until")))
    # Both sides stand in every stretch of the overlap; the one in which it starts counts.
    found = mine.join(theirs, [key, "_stretch"]).filter(meet & (stretch(start) == F.col("_stretch")))
    return found.withColumns({"since": start, "until": F.least("until", "_until")}).select(*spans.columns)


def instant(micros: Column | str) -> Column:
    """Microseconds of this module as a timestamp, NULL for BEGINNING."""
    value = F.col(micros) if isinstance(micros, str) else micros
    return F.when(value > BEGINNING, F.timestamp_micros(value))
