"""Version history of replicated rows and what can be derived from it.

A key's versions are its export row (offset -1, op ``r``) followed by each
valid logged change in log order, exact copies once.  All per-key ordering
goes through :mod:`replicant.operators.sequence`, so hot keys stay split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.functions.parse import DAY_MICROS
from replicant.operators.changes import DUMP_OFFSET
from replicant.operators.sequence import with_later_sum, with_neighbours, with_prior_max
from replicant.presets import UPSERT_OPS


def export_versions(dump: DataFrame, entity: Entity, extra: dict[str, str] | None = None) -> DataFrame:
    """Export rows as the first version of each key; ``extra`` columns are NULL-filled with the given types."""
    extra = extra or {}
    return dump.dropDuplicates([entity.key]).select(
        F.lit("r").alias("op"),
        *[F.col(f.name).cast(f.stored_type).alias(f.name) for f in entity.fields],
        F.lit(None).cast("int").alias("partition"),
        F.lit(DUMP_OFFSET).cast("bigint").alias("offset"),
        *[F.lit(None).cast(t).alias(c) for c, t in extra.items()],
    )


def change_history(versions: DataFrame, entity: Entity) -> DataFrame:
    """Each version with the offset of the key's next version and whether it is current."""
    cols = [c for c in versions.columns if c != entity.key]
    seq = with_neighbours(versions, entity.key, cols, previous=True, following=True)
    return seq.withColumn("is_current", ~F.col("has_next") & (F.col("op") != "d"))


def lost_changes(history: DataFrame, entity: Entity, compare: list[str]) -> DataFrame:
    """Logged updates and deletes whose before image disagrees with the key's previous version.

    ``history`` needs ``has_before`` and ``before_<c>`` for each compared
    column.  A previous delete, or no previous version, counts as absent.
    """
    prev_absent = ~F.col("has_prev") | (F.col("prev_op") == "d")
    mismatch = F.when(prev_absent, F.lit("no_previous"))
    for c in compare:
        mismatch = mismatch.when(~F.col(f"before_{c}").eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
    checked = history.filter(F.col("op").isin("u", "d") & F.col("has_before") & (F.col("offset") >= 0))
    return checked.select(
        entity.key, "partition", "offset",
        F.when(~prev_absent, F.col("prev_offset")).alias("previous_offset"),
        mismatch.alias("mismatch"),
    ).filter(F.col("mismatch").isNotNull())


def units_moved() -> Column:
    """Units by which a version of a history differs from the version before; absent and deleted rows hold none."""
    before = F.when(F.col("has_prev") & (F.col("prev_op") != "d"), F.col("prev_quantity")).otherwise(F.lit(0))
    return (F.when(F.col("op") == "d", F.lit(0)).otherwise(F.col("quantity")).cast("bigint") - before)


def priced(movements: DataFrame, prices: DataFrame, opening: DataFrame) -> DataFrame:
    """Adds ``price``, the product's price when each movement was received (``timestamp``).

    Of the price changes received by then, the one at the highest log
    position decides; before any, the opening price holds.  Changes and
    movements of a product form one sequence by time, cut into days, so a
    busy product is no single task's burden.
    """
    # Times become positions; changes come before movements of the same instant.
    time = F.unix_micros("timestamp") * 2
    winner = F.struct("offset", "partition", "op", "price")
    known = prices.select(F.col("product_id").alias("_product"), time.alias("offset"), F.lit(0).alias("partition"), winner.alias("_change"))
    moved = movements.select(F.coalesce("product_id", F.lit(-1 << 63)).alias("_product"), (time + 1).alias("offset"), F.lit(0).alias("partition"),
                             F.struct(*movements.columns).alias("_moved"))
    sequence = known.unionByName(moved, allowMissingColumns=True)
    valued = with_prior_max(sequence, "_product", "_change", "_last", bucket_width=2 * DAY_MICROS, distinct_positions=False).filter("_moved IS NOT NULL")
    opening = opening.dropDuplicates(["product_id"]).select(F.col("product_id").alias("_product"), F.col("price").alias("_opening"))
    price = F.when(F.col("_last").isNull(), F.col("_opening")).when(F.col("_last.op") != "d", F.col("_last.price"))
    return valued.join(opening, "_product", "left").select("_moved.*", price.alias("price"))


def units_left(receipts: DataFrame, stock: DataFrame, entity: Entity) -> DataFrame:
    """Receipts of which units are still in stock, when units leave in the order they came.

    ``receipts`` has a position and the units received in ``delta``.  A live
    row's units are then those received last: what later receipts do not account for.
    """
    live = stock.filter("quantity > 0").select(entity.key, "product_id", "warehouse_id", "quantity")
    later = with_later_sum(receipts, entity.key, "delta", "_later").join(live, entity.key)
    left = F.least(F.col("delta"), F.col("quantity") - F.col("_later")).cast("bigint")
    return later.withColumn("units_left", left).filter("units_left > 0").drop("_later", "quantity", "delta")


def quantity_deltas(history: DataFrame) -> DataFrame:
    """Units moved by each logged version relative to the key's previous version."""
    is_delete, delta = F.col("op") == "d", units_moved()
    warehouse = F.when(is_delete, F.col("prev_warehouse_id")).otherwise(F.col("warehouse_id"))
    logged = history.filter(F.col("offset") >= 0)
    return logged.select(warehouse.alias("warehouse_id"), "timestamp", delta.alias("delta"))


def stockouts(history: DataFrame, entity: Entity) -> DataFrame:
    """Unbroken runs of versions with quantity 0, each with the version that ended it.

    A run starts where the version before is not empty.  Starts and ends of
    a key alternate, so the run's end is the next of these few rows.
    """
    def empty(side: str) -> Column:
        return F.col(f"{side}op").isin(*UPSERT_OPS) & F.col(f"{side}quantity").eqNullSafe(0)
    was_empty = F.col("has_prev") & empty("prev_")
    turns = history.filter(empty("") != was_empty).select(
        entity.key, "op", "partition", "offset", "timestamp", empty("").alias("starts"))
    ends = with_neighbours(turns, entity.key, ["op", "timestamp"], previous=False)
    closed = F.col("has_next")
    return ends.filter("starts").select(
        entity.key, F.col("offset").alias("start_offset"), F.col("timestamp").alias("started_at"),
        F.when(closed, F.col("next_offset")).alias("end_offset"), F.when(closed, F.col("next_timestamp")).alias("ended_at"),
        F.when(closed, F.when(F.col("next_op") == "d", "delete").otherwise("restock")).alias("ended_by"))


def revived_keys(changes: DataFrame, entity: Entity) -> DataFrame:
    """Keys deleted and later written again, with delete and revive counts."""
    seq = with_neighbours(changes.select(entity.key, "op", "partition", "offset"), entity.key, ["op"])
    is_upsert = F.col("op").isin(*UPSERT_OPS)
    agg = seq.groupBy(entity.key).agg(
        F.count_if(F.col("op") == "d").cast("bigint").alias("deletes"),
        F.count_if(is_upsert & F.col("has_prev") & (F.col("prev_op") == "d")).cast("bigint").alias("revives"),
        F.bool_or(~F.col("has_next") & is_upsert).alias("is_live"),
    )
    return agg.filter(F.col("revives") > 0)


def price_changes(dump: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Per key: upserts whose price differs from the previous upsert (or the export row), and the price range."""
    key = entity.key
    upserts = changes.filter(F.col("op").isin(*UPSERT_OPS)).select(key, "price", "partition", "offset",
                                                                  F.lit(True).alias("_logged"))
    first = dump.dropDuplicates([key]).select(key, "price", F.lit(None).cast("int").alias("partition"),
                                              F.lit(DUMP_OFFSET).cast("bigint").alias("offset"),
                                              F.lit(False).alias("_logged"))
    seq = with_neighbours(upserts.unionByName(first), key, ["price"], following=False)
    logged = seq.filter("_logged")
    changed = F.col("has_prev") & ~F.col("price").eqNullSafe(F.col("prev_price"))
    return logged.groupBy(key).agg(
        F.count_if(changed).cast("bigint").alias("price_changes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def daily_levels(dump: DataFrame, changes: DataFrame, entity: Entity, first_day, last_day,
                 group: str = "warehouse_id", measure: str = "quantity") -> DataFrame:
    """End-of-day live rows and units per ``group`` for every day from first_day to last_day.

    ``changes`` carry a ``day`` column (UTC date of arrival).  The state at
    the end of day D is, per key, the change with the highest position among
    those that arrived on or before D, over the export.  Instead of
    rebuilding the replica once per day, each key contributes only the days
    on which its winning change moves: minus the old row, plus the new one.
    Running sums of those deltas per group give the daily levels.
    """
    key = entity.key
    cand_cols = ["offset", "partition", "op", group, measure]
    logged = changes.select(key, "day", F.struct(*cand_cols).alias("_c"))
    seed = dump.dropDuplicates([key]).select(
        key, F.lit(first_day).cast("date").alias("day"),
        F.struct(F.lit(DUMP_OFFSET).cast("bigint").alias("offset"), F.lit(None).cast("int").alias("partition"),
                 F.lit("r").alias("op"), F.col(group), F.col(measure)).alias("_c"))
    per_day = logged.unionByName(seed).groupBy(key, "day").agg(F.max("_c").alias("_c"))
    w = Window.partitionBy(key).orderBy("day")
    states = (per_day.withColumn("_s", F.max("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                     .withColumn("_p", F.lag("_s").over(w)))
    moved = states.filter(F.col("_p").isNull() | (F.col("_s") != F.col("_p")))
    live = lambda s: F.col(s).isNotNull() & (F.col(f"{s}.op") != "d")
    deltas = moved.select("day", F.explode(F.array(
        F.when(live("_p"), F.struct(F.col(f"_p.{group}").alias(group), F.lit(-1).alias("dr"),
                                    (-F.col(f"_p.{measure}")).cast("bigint").alias("dq"))),
        F.when(live("_s"), F.struct(F.col(f"_s.{group}").alias(group), F.lit(1).alias("dr"),
                                    F.col(f"_s.{measure}").cast("bigint").alias("dq"))),
    )).alias("_d")).filter(F.col("_d").isNotNull()).select("day", "_d.*")
    per_group_day = deltas.groupBy(group, "day").agg(F.sum("dr").alias("dr"), F.sum("dq").alias("dq"))
    spine = (per_group_day.groupBy(group).agg(F.min("day").alias("_from"))
             .select(group, F.explode(F.sequence("_from", F.lit(last_day).cast("date"))).alias("day")))
    filled = spine.join(per_group_day, [group, "day"], "left")
    wg = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    levels = filled.select(
        "day", group,
        F.sum(F.coalesce("dr", F.lit(0))).over(wg).cast("bigint").alias("live_rows"),
        F.sum(F.coalesce("dq", F.lit(0))).over(wg).cast("bigint").alias("total_quantity"),
    )
    return levels.filter(F.col("live_rows") > 0)
