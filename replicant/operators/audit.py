"""Audits of raw log records: positions, copies, replays, keys and schema drift.

The member-level audits read the payload as a VARIANT (``try_parse_json``)
so they can see member names and JSON types that a typed decode discards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.sources.envelope import with_envelope


def dedupe_positions(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); copies at a position are identical."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def partition_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): volume, distinct offsets, copies, offset and time bounds."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.countDistinct("offset").cast("bigint").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ).select("topic", "partition", "records", "distinct_offsets",
             (F.col("records") - F.col("distinct_offsets")).alias("copies"),
             "min_offset", "max_offset", "first_timestamp", "last_timestamp")


def replayed_payloads(classified: DataFrame, entity: Entity) -> DataFrame:
    """Payloads emitted again at later positions (connector restarts).

    Groups on a SHA-256 digest and the length of the value bytes, so the
    shuffle carries 40 bytes per record instead of the payload.
    """
    rows = classified.filter(F.col("raw_value").isNotNull() & ~F.col("error_type").eqNullSafe(F.lit("MALFORMED_PAYLOAD")))
    rows = rows.select(F.sha2(F.col("raw_value"), 256).alias("_h"), F.length("raw_value").alias("_n"),
                       "partition", "offset", entity.key)
    grouped = rows.groupBy("_h", "_n").agg(
        F.min(F.struct("offset", "partition")).alias("_first"),
        F.max("offset").alias("last_offset"),
        F.countDistinct("partition", "offset").cast("bigint").alias("occurrences"),
        F.first(entity.key, ignorenulls=True).alias(entity.key),
    )
    return grouped.filter(F.col("occurrences") >= 2).select(
        F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("first_offset"),
        "last_offset", "occurrences", entity.key)


def message_key(entity: Entity) -> Column:
    """The integer key member of the message key's JSON object."""
    parsed = F.from_json(F.col("key").cast("string"), f"struct<{entity.key}:bigint>", {"allowSingleQuotes": "false"})
    return parsed[entity.key]


def key_mismatches(classified_keys: DataFrame) -> DataFrame:
    """Records whose message key disagrees with the key resolved from the images."""
    mk = F.col("message_key")
    rk = F.col("resolved_key")
    reason = (F.when(mk.isNull() & rk.isNotNull(), F.lit("no_message_key"))
              .when(mk.isNotNull() & rk.isNull(), F.lit("no_image_key"))
              .when(mk.isNotNull() & rk.isNotNull() & (mk != rk), F.lit("different")))
    return classified_keys.select("topic", "partition", "offset", "message_key", "resolved_key",
                                  reason.alias("reason")).filter(F.col("reason").isNotNull())


def image_members(records: DataFrame, entity: Entity | None = None) -> DataFrame:
    """One row per (record, image, member) of payloads that are JSON objects with object images.

    With an ``entity`` each row also carries ``_typed``, the image as the
    typed decode of the same record sees it, so member and decoded value are
    compared without a join (exact copies stay separate rows).
    """
    position = ["topic", "partition", "offset"]
    v = records.select(*position, F.col("value").cast("string").alias("_text"))
    typed = []
    if entity is not None:
        v, typed = with_envelope(v, F.col("_text"), entity, [*position, "_text"]), ["before", "after"]
    v = v.select(*position, *typed, F.expr("try_parse_json(_text)").alias("_v"))

    def image(name: str) -> Column:
        # NULL unless both the payload and the image are objects; a filter on _v would parse every payload again.
        parts = [F.lit(name).alias("image"), F.expr(f"try_variant_get(_v, '$.{name}', 'map<string,variant>')").alias("_members")]
        if entity is not None:
            parts.append(F.col(name).alias("_typed"))
        return F.struct(*parts)
    images = v.select(*position, F.explode(F.array(image("before"), image("after"))).alias("_i")).select(*position, "_i.*")
    keep = [*position, "image"] + (["_typed"] if entity is not None else [])
    return images.select(*keep, F.explode("_members").alias("member", "_val"))


def unknown_members(records: DataFrame, entity: Entity) -> DataFrame:
    """Members of row images whose exact name is not a declared field, with distinct record counts."""
    m = image_members(records).filter(~F.col("member").isin(*entity.field_names))
    return m.groupBy("topic", "image", "member").agg(
        F.countDistinct("partition", "offset").cast("bigint").alias("records"))


def type_mismatches(records: DataFrame, entity: Entity) -> DataFrame:
    """Declared image fields present in the JSON (name ignoring case, value not null) yet NULL after decoding."""
    m = image_members(records, entity).filter(~F.expr("is_variant_null(_val)"))
    names = F.create_map(*[x for f in entity.fields for x in (F.lit(f.name.lower()), F.lit(f.name))])
    m = m.withColumn("field", names[F.lower("member")]).filter(F.col("field").isNotNull())
    decoded_null = F.coalesce(*[F.when(F.col("field") == f.name, F.col(f"_typed.{f.name}").isNull())
                                for f in entity.fields])
    m = m.filter(F.col("_typed").isNull() | decoded_null)
    return m.select("topic", "partition", "offset", "image", "field", "member",
                    F.expr("to_json(_val)").alias("raw_json"))
