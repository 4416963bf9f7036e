"""Flat changes, latest change per key, and the upsert/delete split.

A flat change is ``op``, the entity's typed columns, ``partition`` and
``offset``.  Log position is the only order authority: the highest offset
wins, equal offsets are broken by the highest partition, and neither
``updated_at`` nor the log timestamp takes part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.presets import UPSERT_OPS

# Log position of rows taken from an export: below every logged change.
DUMP_OFFSET = -1

POSITION = ["partition", "offset"]


def change_columns(entity: Entity) -> list[str]:
    return ["op", *entity.field_names, *POSITION]


def flatten(valid_records: DataFrame, entity: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid classified records to flat typed changes; ``keep`` names extra columns carried along."""
    return valid_records.select(
        "op",
        *[F.col(f.name).cast(f.stored_type).alias(f.name) for f in entity.fields],
        *POSITION,
        *keep,
    )


def dump_changes(dump: DataFrame, entity: Entity) -> DataFrame:
    """An exported replica as snapshot-read changes ahead of every logged change.

    Each row becomes op ``r`` at offset -1 with a NULL partition.  Repeated
    export rows stay repeated here; they collapse wherever changes are
    compacted, since they share key and position.
    """
    return dump.select(
        F.lit("r").alias("op"),
        *[F.col(f.name).cast(f.stored_type).alias(f.name) for f in entity.fields],
        F.lit(None).cast("int").alias("partition"),
        F.lit(DUMP_OFFSET).cast("bigint").alias("offset"),
    )


def latest_per_key(changes: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep the whole row with the highest (offset, partition) per key.

    ``row_number() == 1`` lets Catalyst insert a partial group limit before
    the shuffle, so a hot key reaches the exchange as one row per map task
    rather than as all of its changes.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col("offset").desc(), F.col("partition").desc_nulls_last())
    return changes.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def split_actions(latest: DataFrame, entity: Entity) -> DataFrame:
    """Latest changes to ``action`` rows: whole rows to upsert, bare keys to delete."""
    is_upsert = F.col("op").isin(*UPSERT_OPS)
    return latest.select(
        F.when(is_upsert, F.lit("upsert")).when(F.col("op") == "d", F.lit("delete")).alias("action"),
        entity.key,
        *[F.when(is_upsert, F.col(f.name)).alias(f.name) for f in entity.payload_fields],
    )


def current_state(changes: DataFrame, entity: Entity) -> DataFrame:
    """Replica rows from a set of changes: latest per key, deletes removed."""
    latest = latest_per_key(changes, entity.key)
    return latest.filter(F.col("op") != "d").select(*entity.field_names)
