"""Replica rows to keyed, schema-less JSON change records, and snapshot events.

Encoded values follow the change-envelope shape the decoders read: ``before``,
``after`` and ``op``, decimals as text with their scale, instants as ISO-8601
UTC text with six fraction digits, NULL columns as JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replicant.entity import Entity, Field
from replicant.functions.parse import decimal_text, iso_utc_text
from replicant.operators.changes import dump_changes

KEEP_NULLS = {"ignoreNullFields": "false"}


def image(entity: Entity, row: str | None = None) -> Column:
    """A row image as it stands in a change record, from the frame's columns or from those of the struct ``row``."""
    def wire(f: Field) -> Column:
        stored = F.col(f"{row}.{f.name}" if row else f.name)
        text = {"decimal": decimal_text, "timestamp": iso_utc_text}.get(f.parse)
        return text(stored) if text else stored.cast(f.wire_type)
    return F.struct(*[wire(f).alias(f.name) for f in entity.fields])


def snapshot_events(rows: DataFrame, entity: Entity) -> DataFrame:
    """Existing rows as op ``r`` changes at offset -1, one per key."""
    return dump_changes(rows.dropDuplicates([entity.key]), entity)


def encode_changes(rows: DataFrame, entity: Entity, op: str = "r") -> DataFrame:
    """Rows to (key, topic, key JSON, value JSON) change records; no tombstones."""
    envelope = F.struct(F.lit(None).cast(entity.image_ddl()).alias("before"), image(entity).alias("after"), F.lit(op).alias("op"))
    return rows.select(
        F.col(entity.key),
        F.lit(entity.topic).alias("topic"),
        F.to_json(F.struct(F.col(entity.key))).alias("key"),
        F.to_json(envelope, KEEP_NULLS).alias("value"),
    )
