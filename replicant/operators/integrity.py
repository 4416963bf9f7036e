"""Referential and schema integrity: cascades, orphans and constraint checks.

The replica target deliberately has no foreign keys, because parents and
children arrive on independent topics and converge eventually.  These
operators report or derive; none of them rejects a change for a missing
parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.presets import UPSERT_OPS


def cascade_deletes(children: DataFrame, parent_deletes: dict[str, DataFrame], entity: Entity) -> DataFrame:
    """One ``d`` change per child row whose parent is deleted, once even if both parents go.

    ``parent_deletes`` maps a foreign-key column to a frame of deleted parent
    keys in a column of the same name.
    """
    cols = [entity.key, *[fk.column for fk in entity.foreign_keys]]
    hits = [children.join(keys.select(col).distinct(), col, "left_semi").select(*cols)
            for col, keys in parent_deletes.items()]
    unioned = reduce(DataFrame.unionByName, hits)
    return unioned.dropDuplicates([entity.key]).select(F.lit("d").alias("op"), *cols)


def orphans(children: DataFrame, parents: dict[str, DataFrame], entity: Entity) -> DataFrame:
    """Child rows whose parent key is absent, one row per missing parent.

    ``parents`` maps a foreign-key column to the parent replica, whose key
    column carries the same name.  Reports only: orphans are expected while
    topics catch up with each other.
    """
    cols = [entity.key, *[fk.column for fk in entity.foreign_keys]]
    labels = {fk.column: fk.parent for fk in entity.foreign_keys}
    parts = []
    for col, parent in parents.items():
        missing = children.join(parent.select(col).distinct(), col, "left_anti")
        parts.append(missing.select(*cols, F.lit(singular(labels[col])).alias("missing")))
    return reduce(DataFrame.unionByName, parts)


def singular(name: str) -> str:
    return name[:-1] if name.endswith("s") else name


def _length_over(col: str, limit: int) -> Column:
    return F.char_length(F.col(col)) > limit


def constraint_violations(table: DataFrame, entity: Entity, table_name: str) -> DataFrame:
    """Rows of an export that break the target schema.

    PRIMARY_KEY: the id occurs in more than one row (exact repeats included).
    UNIQUE_PAIR: a unique column set is held by more than one distinct id;
    every such id is listed.  NOT_NULL, CHECK (quantity below 0) and LENGTH
    (Unicode code points over the column limit) test single rows.  One row
    per (table_name, row_id, violation).
    """
    key = entity.key
    parts = []
    dup = table.groupBy(key).count().filter(F.col("count") > 1)
    parts.append(dup.select(F.col(key).alias("row_id"), F.lit("PRIMARY_KEY").alias("violation")))
    for cols in entity.unique:
        present = table.select(key, *cols).dropna(subset=list(cols)).distinct()
        shared = present.groupBy(*cols).agg(F.countDistinct(key).alias("_ids")).filter(F.col("_ids") > 1)
        parts.append(present.join(shared.select(*cols), list(cols), "left_semi")
                     .select(F.col(key).alias("row_id"), F.lit("UNIQUE_PAIR").alias("violation")))
    row_checks: list[tuple[Column, str]] = []
    for f in entity.fields:
        if f.not_null:
            row_checks.append((F.col(f.name).isNull(), "NOT_NULL"))
    for col, _ in entity.checks:
        row_checks.append((F.col(col) < 0, "CHECK"))
    for f in entity.fields:
        if f.max_length:
            row_checks.append((_length_over(f.name, f.max_length), "LENGTH"))
    if row_checks:
        flags = F.array(*[F.when(cond, F.lit(label)) for cond, label in row_checks])
        single = table.select(F.col(key).alias("row_id"), F.explode(flags).alias("violation"))
        parts.append(single.filter(F.col("violation").isNotNull()))
    out = reduce(DataFrame.unionByName, parts).distinct()
    return out.select(F.lit(table_name).alias("table_name"), "row_id", "violation")


def constraint_rule(entity: Entity) -> Column:
    """Name of the first column, in column order, that breaks a NOT NULL or length limit."""
    chain = None
    for f in entity.fields:
        conds = []
        if f.not_null:
            conds.append(F.col(f.name).isNull())
        if f.max_length:
            conds.append(_length_over(f.name, f.max_length))
        for cond in conds:
            chain = F.when(cond, F.lit(f.name)) if chain is None else chain.when(cond, F.lit(f.name))
    return chain if chain is not None else F.lit(None).cast("string")


def with_constraint_check(valid_records: DataFrame, entity: Entity) -> DataFrame:
    """Valid classified records with ``constraint_rule`` set where an upsert would break the target.

    Such records become dead letters with error type CONSTRAINT_VIOLATION
    instead of changes; the check runs after every validation rule.
    """
    rule = F.when(F.col("op").isin(*UPSERT_OPS), constraint_rule(entity))
    return valid_records.withColumn("constraint_rule", rule)
