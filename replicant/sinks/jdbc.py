"""A relational replica target: staging tables and one transaction per batch.

Per batch, executors write the compacted upserts and the delete keys to two
staging tables through Spark's JDBC writer (values are bound by the driver's
prepared statements).  Then one transaction on the Spark driver deletes the
keys and merges the staged rows, so a failed batch leaves no partial change
and a replayed batch rewrites the same rows.  Staging is de-duplicated in
the merge in case a task ran twice.  Connection failures are retried as a
whole unit; other errors fail the batch.

Rows that would break the target's NOT NULL or length limits are turned
into dead letters (CONSTRAINT_VIOLATION) before staging.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any, Callable

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.entity import Entity
from replicant.operators.changes import flatten, latest_per_key
from replicant.operators.deadletters import dead_letters
from replicant.operators.integrity import with_constraint_check
from replicant.operators.merge import delete_keys, upsert_rows
from replicant.operators.validate import invalid, valid
from replicant.presets import CONSTRAINT_VIOLATION
from replicant.sinks import dead_letters as dl_sink

# SQLSTATE class of connection exceptions.
CONNECTION_SQLSTATE_CLASS = "08"


def quote(identifier: str) -> str:
    """A double-quoted SQL identifier; embedded quotes are doubled."""
    return '"' + identifier.replace('"', '""') + '"'


def qualified(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    entity: Entity
    properties: dict[str, str] = field(default_factory=dict)
    dialect: str = "postgresql"

    @property
    def staging(self) -> str:
        return f"{self.table}_staging"

    @property
    def staged_keys(self) -> str:
        return f"{self.table}_delete_keys"

    def delete_statement(self) -> str:
        k = quote(self.entity.key)
        return (f"DELETE FROM {qualified(self.table)} WHERE {k} IN "
                f"(SELECT {k} FROM {qualified(self.staged_keys)})")

    def merge_statement(self) -> str:
        cols = [quote(c) for c in self.entity.field_names]
        k = quote(self.entity.key)
        source = f"SELECT DISTINCT {', '.join(cols)} FROM {qualified(self.staging)}"
        others = [c for c in cols if c != k]
        if self.dialect == "postgresql":
            updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
            return (f"INSERT INTO {qualified(self.table)} ({', '.join(cols)}) {source} "
                    f"ON CONFLICT ({k}) DO UPDATE SET {updates}")
        updates = ", ".join(f"{c} = s.{c}" for c in others)
        return (f"MERGE INTO {qualified(self.table)} t USING ({source}) s ON t.{k} = s.{k} "
                f"WHEN MATCHED THEN UPDATE SET {updates} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")


def _java_causes(error: BaseException) -> Iterator[Any]:
    """The Java exception behind a Python one, then each one's cause; an executor's error comes wrapped in Spark's."""
    found = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while found is not None:
        yield found
        found = found.getCause()


def _sql_states(error: BaseException) -> Iterator[str | None]:
    """SQL states of an error and of all that caused it; None for causes that are no SQL errors."""
    cause: BaseException | None = error
    while cause is not None:
        yield getattr(cause, "sqlstate", None)
        for java in _java_causes(cause):
            with suppress(Py4JError, AttributeError):  # not an SQLException
                yield java.getSQLState()
        cause = cause.__cause__


def is_connection_error(error: BaseException) -> bool:
    """True if a lost connection (SQLSTATE class 08) is the error or lies among its causes."""
    return any((state or "").startswith(CONNECTION_SQLSTATE_CLASS) for state in _sql_states(error))


def through_reconnects(unit: Callable[[], None], pauses: Sequence[float] = (2.0, 2.0), sleep: Callable[[float], None] = time.sleep) -> None:
    """Do a unit of work; after a lost connection do all of it again, once per pause in seconds."""
    waits = iter(pauses)
    while True:
        try:
            return unit()
        except Exception as error:
            wait = next(waits, None) if is_connection_error(error) else None
            if wait is None:
                raise
        sleep(wait)


def run_transaction(connect: Callable[[], Any], statements: list[str]) -> None:
    """Execute statements in one transaction; roll back and re-raise on any error."""
    conn = connect()
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for s in statements:
                stmt.executeUpdate(s)
        finally:
            stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jvm_connector(spark: SparkSession, target: JdbcTarget) -> Callable[[], Any]:
    """Opens a JDBC connection in the driver's JVM with the target's properties."""
    def connect():
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in target.properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(target.url, props)
    return connect


class JdbcBatchWriter:
    """``foreachBatch`` function applying classified records to a JDBC target."""

    def __init__(self, spark: SparkSession, target: JdbcTarget, dead_letter_path: str,
                 connect: Callable[[], Any] | None = None, pauses: Sequence[float] = (2.0, 2.0)):
        self.spark = spark
        self.target = target
        self.dead_letter_path = dead_letter_path
        self.connect = connect or jvm_connector(spark, target)
        self.pauses = pauses

    def split(self, classified: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(upsert rows, delete keys, dead letters) of one batch."""
        e = self.target.entity
        checked = with_constraint_check(valid(classified), e)
        rejected = checked.filter(F.col("constraint_rule").isNotNull()).withColumn(
            "error_type", F.lit(CONSTRAINT_VIOLATION))
        letters = dead_letters(invalid(classified)).unionByName(dead_letters(rejected))
        latest = latest_per_key(flatten(checked.filter(F.col("constraint_rule").isNull()), e), e.key)
        return upsert_rows(latest, e), delete_keys(latest, e), letters

    def stage(self, rows: DataFrame, table: str) -> None:
        """Replace a staging table's rows, written by the executors."""
        rows.write.mode("overwrite").options(**self.target.properties, truncate="true").jdbc(self.target.url, table)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upserts, keys, letters = self.split(batch)
            dl_sink.write_batch(letters, self.dead_letter_path, batch_id)

            def unit() -> None:
                self.stage(upserts, self.target.staging)
                self.stage(keys, self.target.staged_keys)
                run_transaction(self.connect, [self.target.delete_statement(), self.target.merge_statement()])
            through_reconnects(unit, self.pauses)
        finally:
            batch.unpersist()
