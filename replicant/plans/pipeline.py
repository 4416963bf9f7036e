"""Building blocks shared by the jobs: classified logs, changes and replicas.

The batch replica is one union and one compaction: the export as
snapshot-read changes at offset -1, plus every valid logged change, then the
latest change per key with deletes removed.  It is the same result the
streaming replication reaches batch by batch, computed with one shuffle on
the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replicant.entity import Entity
from replicant.operators.changes import current_state, dump_changes, flatten
from replicant.operators.validate import classify, valid
from replicant.plans import tables
from replicant.sources.envelope import decode_envelope


def classified(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return classify(decode_envelope(tables.log(spark, data_dir, entity), entity), entity)


def changes(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Flat valid changes of the whole log (exact copies included)."""
    return flatten(valid(classified(spark, data_dir, entity)), entity)


def replica_from(dump: DataFrame, log_changes: DataFrame, entity: Entity) -> DataFrame:
    return current_state(dump_changes(dump, entity).unionByName(log_changes), entity)


def replica(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Current replica after the whole log, starting from the export."""
    return replica_from(tables.dump(spark, data_dir, entity), changes(spark, data_dir, entity), entity)


def unique_dump(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """The export with repeated rows once (rows sharing a key are identical)."""
    return tables.dump(spark, data_dir, entity).dropDuplicates([entity.key])
