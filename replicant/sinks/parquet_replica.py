"""A file replica made of per-batch change folders.

Each batch writes its compacted changes, with their log positions and with
deletes kept, into its own ``batch_id=N`` folder, replacing that folder if
the batch runs again.  Replays are therefore harmless and folder order never
matters: the current state is the latest change per key over all folders,
deletes removed.  The export is batch 0 at offset -1, below every logged
change.  Reads slow down as folders pile up; :func:`compact` writes one
compacted folder in their stead and lists those that readers can now skip.

Every write makes a new ``version=V`` folder inside its batch's folder, and
the list names versions.  So a batch that is written again after a compaction
counts again, with whatever it holds by then.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replicant.entity import Entity
from replicant.operators.changes import change_columns, dump_changes, latest_per_key

SNAPSHOT_BATCH = 0
# Where compacted folders go; no stream batch can own this id.
COMPACTED_BATCH = -1


def change_schema(entity: Entity) -> T.StructType:
    ddl = ["op string", *[f"{f.name} {f.stored_type}" for f in entity.fields], "partition int", "offset bigint", "batch_id bigint", "version string"]
    return T.StructType.fromDDL(",".join(ddl))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def new_version() -> str:
    """A name that no earlier write has used."""
    return f"v{uuid.uuid4().hex}"


def write_batch(changes: DataFrame, root: str, batch_id: int, entity: Entity, mode: str = "overwrite") -> str:
    """Write one batch's latest changes to its own folder, replacing only that folder; returns the new version."""
    version = new_version()
    out = latest_per_key(changes, entity.key).select(*change_columns(entity), F.lit(version).alias("version"))
    out.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("version").parquet(batch_path(root, batch_id))
    return version


def write_snapshot(dump: DataFrame, root: str, entity: Entity) -> str:
    """The export as batch 0: its rows as op r changes at offset -1."""
    return write_batch(dump_changes(dump, entity), root, SNAPSHOT_BATCH, entity)


def _superseded_path(root: str) -> str:
    # The underscore keeps the list out of the replica's own folders.
    return f"{root.rstrip('/')}/_superseded"


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Versions that readers skip; one per replaced folder, so the list is short."""
    try:
        rows = spark.read.schema("version string").parquet(_superseded_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row.version for row in rows.distinct().collect()]


def supersede(spark: SparkSession, root: str, old: list[str]) -> None:
    """List versions that readers shall skip from now on."""
    if old:
        spark.createDataFrame([(v,) for v in old], "version string").coalesce(1).write.mode("append").parquet(_superseded_path(root))


def read_changes(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """All changes of the versions in use; skipped folders are not scanned."""
    changes = spark.read.schema(change_schema(entity)).parquet(root)
    old = superseded(spark, root)
    return changes.filter(~F.col("version").isin(old)) if old else changes


def versions(spark: SparkSession, root: str, entity: Entity) -> list[str]:
    """The versions in use."""
    return sorted(row.version for row in read_changes(spark, root, entity).select("version").distinct().collect())


def read_latest(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Latest change per key over all folders, deletes kept."""
    return latest_per_key(read_changes(spark, root, entity), entity.key).select(*change_columns(entity))


def read_current(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Current replica rows: latest change per key, deletes removed."""
    return read_latest(spark, root, entity).filter(F.col("op") != "d").select(*entity.field_names)


def compact(spark: SparkSession, root: str, entity: Entity) -> list[str]:
    """Write the latest change per key of all folders to a new one; returns the versions it replaces.

    The replaced versions are listed only after the new one is complete.  A
    stop in between leaves both, which is harmless as the latest change per
    key wins.  Nothing is deleted: the folders of the versions returned are
    no longer read and may be removed.
    """
    old = versions(spark, root, entity)
    if old:
        changes = read_changes(spark, root, entity).filter(F.col("version").isin(old))
        write_batch(changes, root, COMPACTED_BATCH, entity, mode="append")
        supersede(spark, root, old)
    return old


def keep_only(spark: SparkSession, root: str, entity: Entity, kept: list[str]) -> None:
    """Leave only the given versions in use, as after a rebuild from the start."""
    supersede(spark, root, [v for v in versions(spark, root, entity) if v not in kept])
