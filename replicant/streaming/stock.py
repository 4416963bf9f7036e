"""Units in stock per product category, kept current while products and inventory both change.

Two streaming queries follow each other.  The first remembers the newest
version of every inventory row; a newer one takes the row's units from the
product that held them and gives them to the product that holds them now.  It
writes these moves to a file sink, which commits each batch once.  The second
reads them beside the product changes, remembers the category and the units of
every product, and moves the units between categories when either changes.

Both remember their rows in a fixed number of blocks, dealt by a hash of the
key, as calling Python once per row costs far more than the row's own work.  A
batch reads and writes the blocks that it changes.  Moves are added up per block
before they are written, so a product in very many rows gives few moves.

Only log positions decide which version is newer, and units are added up, so
the totals do not depend on how the logs interleave or are cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Blocks that the remembered rows are dealt to; a checkpoint can only be continued with the number it began with.
BLOCKS = 4096

MOVED = "product_id long, live_rows long, quantity long"
TOTALS = "category string, live_rows long, total_quantity long"
# What a block remembers: an array per column, keys first.
ITEMS = "inventory_id array<long>, offset array<long>, partition array<int>, product_id array<long>, live_rows array<long>, quantity array<long>"
PRODUCTS = "product_id array<long>, offset array<long>, partition array<int>, category array<string>, live_rows array<long>, quantity array<long>"
# Position of a product that no change has named yet: before every export row.
UNKNOWN = (-2, -1)


def _rows(batches: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].tolist() for name in columns), strict=True)


def _recall(state: GroupState) -> dict[int, tuple]:
    """The rows that a block remembers, by key."""
    if not state.exists:
        return {}
    keys, *columns = state.get
    return dict(zip(keys, zip(*columns, strict=True), strict=True))


def _remember(state: GroupState, rows: dict[int, tuple]) -> None:
    state.update((list(rows), *map(list, zip(*rows.values(), strict=True))))


class _Moves(dict):
    """Live rows and units that enter (or leave, if negative) each holder."""

    def add(self, holder: int | str | None, live_rows: int, quantity: int) -> None:
        rows, units = self.get(holder, (0, 0))
        self[holder] = rows + live_rows, units + quantity

    def frame(self, columns: list[str]) -> pd.DataFrame:
        return pd.DataFrame([(holder, *moved) for holder, moved in self.items() if any(moved)], columns=columns)


def move_items(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Units that the newest versions of a block's inventory rows take from products and give to others."""
    items, moves = _recall(state), _Moves()
    for item, at, part, product, rows, units in _rows(batches, ["inventory_id", "offset", "partition", "product_id", "live_rows", "quantity"]):
        held = items.get(item)
        if held is None or (at, part) > held[:2]:
            if held is not None:
                moves.add(held[2], -held[3], -held[4])
            moves.add(product, rows, units)
            items[item] = at, part, product, rows, units
    if moves:
        _remember(state, items)
        yield moves.frame(["product_id", "live_rows", "quantity"])


def move_products(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Units that leave or enter categories because the units or the category of a block's products changed."""
    products, moves = _recall(state), _Moves()
    for product, at, part, name, rows, units in _rows(batches, ["product_id", "offset", "partition", "category", "live_rows", "quantity"]):
        offset, partition, category, live_rows, quantity = products.get(product, (*UNKNOWN, None, 0, 0))
        moves.add(category, -live_rows, -quantity)
        live_rows, quantity = live_rows + rows, quantity + units
        if (at, part) > (offset, partition):
            offset, partition, category = at, part, name if isinstance(name, str) else None
        moves.add(category, live_rows, quantity)
        products[product] = offset, partition, category, live_rows, quantity
    _remember(state, products)
    yield moves.frame(["category", "live_rows", "total_quantity"])


def _keyed(name: str) -> list[Column]:
    """A key column and its block; rows without a key share a block of their own."""
    key = F.col(name)
    return [F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(BLOCKS))).alias("block"), F.coalesce(key, F.lit(0)).cast("long").alias(name)]


def _position() -> list[Column]:
    return [F.col("offset"), F.coalesce("partition", F.lit(-1)).alias("partition")]


def start_moves(inventory: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Writes the units that flat inventory changes move between products, and ends when all are read."""
    live = F.col("op") != "d"
    items = inventory.select(
        *_keyed("inventory_id"), *_position(), F.coalesce("product_id", F.lit(0)).cast("long").alias("product_id"),
        live.cast("long").alias("live_rows"), F.when(live, F.col("quantity")).otherwise(0).cast("long").alias("quantity"),
    )
    moves = items.groupBy("block").applyInPandasWithState(move_items, MOVED, ITEMS, "append", GroupStateTimeout.NoTimeout)
    writer = moves.writeStream.format("parquet").option("path", root).option("checkpointLocation", checkpoint)
    return writer.queryName("stock_moves").trigger(availableNow=True).start()


def category_moves(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Changes of each category's live rows and units, from streams of flat product changes and of moved units."""
    nothing = F.lit(0).cast("long")
    named = products.select(
        *_keyed("product_id"), *_position(), F.when(F.col("op") != "d", F.col("category")).alias("category"), nothing.alias("live_rows"), nothing.alias("quantity")
    )
    # Moved units say nothing about the category.
    units = moves.select(
        *_keyed("product_id"), F.lit(UNKNOWN[0]).cast("long").alias("offset"), F.lit(UNKNOWN[1]).alias("partition"), F.lit(None).cast("string").alias("category"), "live_rows", "quantity"
    )
    return named.unionByName(units).groupBy("block").applyInPandasWithState(move_products, TOTALS, PRODUCTS, "append", GroupStateTimeout.NoTimeout)


def _summed(moves: DataFrame) -> DataFrame:
    return moves.groupBy("category").agg(F.sum("live_rows").alias("live_rows"), F.sum("total_quantity").alias("total_quantity"))


def read_moves(spark: SparkSession, root: str) -> DataFrame:
    """Stream of the committed moves."""
    return spark.readStream.schema(MOVED).parquet(root)


def start_totals(moves: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Adds each batch's changes, a row per category, in a folder of its own; a batch that runs again replaces it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _summed(batch).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = moves.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.queryName("stock_by_category").trigger(availableNow=True).start()


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Live inventory rows and units per category after all batches; categories without rows are left out."""
    return _summed(spark.read.schema(TOTALS).parquet(root)).filter("live_rows > 0")
