"""Key resolution, classification and routing of decoded change events.

Every record gets at most one ``error_type``: the first rule that fires.
The generic rules come first for every entity, then the entity's own rules,
which apply to upserts (ops r, c, u) only.  Deletes face the generic rules
alone.  All rules fold into one ``CASE WHEN`` inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.functions.parse import safe_decimal, safe_timestamp
from replicant.presets import INVALID_OPERATION, MALFORMED_PAYLOAD, UPSERT_OPS, VALID_OPS, missing_key_error

_PARSERS = {"decimal": lambda c: safe_decimal(c), "timestamp": lambda c: safe_timestamp(c)}


def resolved_columns(entity: Entity) -> list[Column]:
    """Key columns from ``after``, falling back to ``before`` whatever the op."""
    return [
        F.coalesce(F.col(f"after.{f.name}"), F.col(f"before.{f.name}")).alias(f.name)
        for f in entity.fallback_fields
    ]


def resolve_keys(decoded: DataFrame, entity: Entity) -> DataFrame:
    """Decoded records with their own key and foreign keys resolved."""
    return decoded.select("topic", "partition", "offset", "op", *resolved_columns(entity))


def _payload_columns(entity: Entity) -> list[Column]:
    cols: list[Column] = []
    for f in entity.fields:
        if f.fallback:
            continue
        raw = F.col(f"after.{f.name}")
        if f.parse:
            cols.append(raw.alias(f"{f.name}_raw"))
            cols.append(_PARSERS[f.parse](raw).alias(f.name))
        else:
            cols.append(raw.alias(f.name))
    return cols


def error_type(entity: Entity) -> Column:
    """The ordered rule chain as one Column; NULL means valid."""
    c = F.col
    is_upsert = c("op").isin(*UPSERT_OPS)
    chain = F.when(c("op").isNull() & c("before").isNull() & c("after").isNull(), F.lit(MALFORMED_PAYLOAD))
    chain = chain.when(c("op").isNull() | ~c("op").isin(*VALID_OPS), F.lit(INVALID_OPERATION))
    chain = chain.when(c(entity.key).isNull(), F.lit(missing_key_error(entity.key)))
    for rule in entity.rules:
        cond = rule.condition(c)
        if rule.upserts_only:
            cond = is_upsert & cond
        chain = chain.when(cond, F.lit(rule.error_type))
    return chain


def classify(decoded: DataFrame, entity: Entity) -> DataFrame:
    """Add resolved keys, raw and parsed payload values and ``error_type``."""
    enriched = decoded.select("*", *resolved_columns(entity), *_payload_columns(entity))
    return enriched.withColumn("error_type", error_type(entity))


def valid(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("error_type").isNull())


def invalid(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("error_type").isNotNull())


def route(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete split: (valid, invalid)."""
    return valid(classified), invalid(classified)
