"""Payload capture and envelope decoding.

The JSON change envelope is parsed exactly once.  Wrapping ``from_json`` in
a generator (``inline``) stops the optimizer from copying the
parse into every later filter that reads a decoded field; the generator
keeps rows whose payload is NULL or not JSON, so no record is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replicant.entity import Entity

# Strict JSON: a single-quoted document is not a change envelope.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

LINEAGE = ["raw_value", "topic", "partition", "offset", "timestamp"]


def capture(records: DataFrame) -> DataFrame:
    """Keep the payload as text beside its log position; drop the message key."""
    return records.select(
        F.col("value").cast("string").alias("raw_value"),
        "topic", "partition", "offset", "timestamp",
    )


def _text(member: Column) -> Column:
    """A JSON string's text; NULL for a member of any other type."""
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string"))


def with_envelope(rows: DataFrame, payload: Column, entity: Entity, keep: list[str]) -> DataFrame:
    """``op``, ``before`` and ``after`` of a JSON text beside the kept columns.

    The text is parsed as the only element of an array, so anything after
    the object makes it malformed.
    """
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<{entity.envelope_ddl()}>", JSON_OPTIONS)

    def image(found: Column) -> Column:
        members = [(_text(found[f.name]) if f.wire_type == "string" else found[f.name]).alias(f.name) for f in entity.fields]
        return F.when(found.isNotNull(), F.struct(*members))

    def typed(found: Column) -> Column:
        return F.struct(_text(found["op"]).alias("op"), image(found["before"]).alias("before"), image(found["after"]).alias("after"))
    only = F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, found[0]))
    return rows.select(*keep, F.inline(F.transform(only, typed))).select("op", "before", "after", *keep)


def decode_envelope(records: DataFrame, entity: Entity) -> DataFrame:
    """Decode log records into ``op``, ``before``, ``after`` beside their lineage.

    Never fails and never drops a record: NULL, empty, truncated or non-object
    payloads, and envelopes wrapped in a ``payload`` member, decode to all-NULL
    ``op``/``before``/``after``.  A member of the wrong JSON type decodes to
    NULL while its siblings are kept.
    """
    return with_envelope(capture(records), F.col("raw_value"), entity, LINEAGE)
