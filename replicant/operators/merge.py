"""Keyed merges onto a replica table: delete by key and upsert by key.

Both are anti joins on the key, so the replica is shuffled once and the
changes side can be broadcast by adaptive execution when its measured size
allows.  Both are idempotent: applying the same changes twice gives the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.presets import UPSERT_OPS


def delete_keys(latest: DataFrame, entity: Entity) -> DataFrame:
    """Keys whose latest change is a delete."""
    return latest.filter(F.col("op") == "d").select(entity.key)


def upsert_rows(latest: DataFrame, entity: Entity) -> DataFrame:
    """Whole rows of keys whose latest change is r, c or u."""
    return latest.filter(F.col("op").isin(*UPSERT_OPS)).select(*entity.field_names)


def apply_deletes(target: DataFrame, keys: DataFrame, entity: Entity) -> DataFrame:
    """Hard delete: unknown keys and an empty key set are no-ops."""
    return target.join(keys.select(entity.key), entity.key, "left_anti")


def apply_upserts(target: DataFrame, rows: DataFrame, entity: Entity) -> DataFrame:
    """Insert missing keys and overwrite every non-key column of present ones, NULLs included."""
    cols = entity.field_names
    kept = target.join(rows.select(entity.key), entity.key, "left_anti").select(*cols)
    return kept.unionByName(rows.select(*cols))


def apply_changes(target: DataFrame, latest: DataFrame, entity: Entity) -> DataFrame:
    """Deletes and upserts of one compacted batch applied to a target."""
    cols = entity.field_names
    kept = target.join(latest.select(entity.key), entity.key, "left_anti").select(*cols)
    return kept.unionByName(upsert_rows(latest, entity))
