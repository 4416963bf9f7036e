"""JDBC target: quoted statements, one transaction per batch, retry of connection failures only."""

import pytest

from replicant.presets import INVENTORY, PRODUCTS
from replicant.sinks.jdbc import JdbcTarget, quote, run_transaction, through_reconnects
from replicant.sinks import jdbc

from helpers import envelope, log_frame, product_row, record


class ConnectionLost(Exception):
    sqlstate = "08006"


class Fake:
    def __init__(self, fail_on=None):
        self.fail_on, self.executed, self.committed, self.rolled_back, self.closed = fail_on, [], False, False, False

    def setAutoCommit(self, flag):
        self.auto = flag

    def createStatement(self):
        conn = self

        class S:
            def executeUpdate(self, sql):
                if conn.fail_on and conn.fail_on in sql:
                    raise RuntimeError("constraint")
                conn.executed.append(sql)

            def close(self):
                pass
        return S()

    def commit(self):
        self.committed = True

    def rollback(self):
        self.rolled_back = True

    def close(self):
        self.closed = True


def test_identifiers_are_quoted():
    assert quote('a"b') == '"a""b"'
    t = JdbcTarget("jdbc:x", "public.products", PRODUCTS)
    assert t.delete_statement() == ('DELETE FROM "public"."products" WHERE "product_id" IN '
                                    '(SELECT "product_id" FROM "public"."products_delete_keys")')
    m = t.merge_statement()
    assert 'ON CONFLICT ("product_id") DO UPDATE SET "name" = EXCLUDED."name"' in m
    assert "SELECT DISTINCT" in m
    assert "MERGE INTO" in JdbcTarget("jdbc:x", "inventory", INVENTORY, dialect="ansi").merge_statement()


def test_transaction_commits_or_rolls_back_whole():
    ok = Fake()
    run_transaction(lambda: ok, ["DELETE a", "MERGE b"])
    assert ok.committed and not ok.rolled_back and ok.executed == ["DELETE a", "MERGE b"] and ok.closed
    bad = Fake(fail_on="MERGE")
    with pytest.raises(RuntimeError):
        run_transaction(lambda: bad, ["DELETE a", "MERGE b"])
    assert bad.rolled_back and not bad.committed and bad.closed


class Staged(jdbc.JdbcBatchWriter):
    """Records what is staged; the first `lost` stagings lose their connection."""

    def __init__(self, *args, lost=0, **options):
        super().__init__(*args, **options)
        self.lost, self.stagings = lost, []

    def stage(self, rows, table):
        self.stagings.append(table)
        if len(self.stagings) <= self.lost:
            raise ConnectionLost()


def one_change(spark):
    from replicant.operators.validate import classify
    from replicant.sources.envelope import decode_envelope
    return classify(decode_envelope(log_frame(spark, [record("erp.public.products", 1, envelope("u", None, product_row()))]), PRODUCTS), PRODUCTS)


def test_a_connection_lost_while_staging_repeats_the_whole_unit(spark, tmp_path):
    connection = Fake()
    target = JdbcTarget("jdbc:x", "products", PRODUCTS)
    writer = Staged(spark, target, str(tmp_path), connect=lambda: connection, pauses=(0, 0), lost=2)
    writer(one_change(spark), 1)
    assert writer.stagings == ["products_staging"] * 3 + ["products_delete_keys"]
    assert connection.committed and len(connection.executed) == 2
    with pytest.raises(ConnectionLost):
        Staged(spark, target, str(tmp_path), connect=lambda: connection, pauses=(0, 0), lost=3)(one_change(spark), 2)


def test_only_lost_connections_are_waited_for():
    waits, errors = [], [ConnectionLost(), ConnectionLost(), ValueError("bad row")]

    def unit():
        raise errors.pop(0)
    with pytest.raises(ValueError):
        through_reconnects(unit, sleep=waits.append)
    assert waits == [2.0, 2.0] and not errors


class JavaError:
    """A Java exception as the gateway shows it."""

    def __init__(self, state=None, cause=None):
        self.state, self.cause = state, cause

    def getCause(self):
        return self.cause

    def __getattr__(self, name):
        if name == "getSQLState" and self.state:
            return lambda: self.state
        raise AttributeError(name)


def test_a_connection_lost_on_an_executor_is_found_among_the_causes():
    def raised(java):
        error = RuntimeError("Job aborted due to stage failure")
        error.java_exception = java
        return error
    assert jdbc.is_connection_error(raised(JavaError(cause=JavaError(cause=JavaError("08006")))))
    assert not jdbc.is_connection_error(raised(JavaError(cause=JavaError("23505"))))
    outer = ValueError("batch failed")
    outer.__cause__ = raised(JavaError("08001"))
    assert jdbc.is_connection_error(outer) and not jdbc.is_connection_error(ValueError("bad row"))


def test_executor_errors_reach_the_driver_with_their_cause(spark):
    from pyspark.sql import functions as F
    from replicant.sinks.jdbc import _java_causes
    with pytest.raises(Exception) as caught:
        spark.range(1, numPartitions=1).select(F.raise_error(F.concat(F.lit("row "), "id"))).collect()
    assert any("row 0" in str(java.getMessage()) for java in _java_causes(caught.value))
    assert not jdbc.is_connection_error(caught.value)


def test_batch_split_rejects_over_long_names(spark, tmp_path):
    from replicant.operators.validate import classify
    from replicant.sources.envelope import decode_envelope
    # A 201-character product name invented for the test.
    rows = [record("erp.public.products", 1, envelope("u", None, product_row(product_id=1, name="n" * 201))),
            record("erp.public.products", 2, envelope("u", None, product_row(product_id=2))),
            record("erp.public.products", 3, envelope("d", {"product_id": 3}, None)),
            record("erp.public.products", 4, envelope("u", None, product_row(product_id=4, price="ABC")))]
    c = classify(decode_envelope(log_frame(spark, rows), PRODUCTS), PRODUCTS)
    writer = jdbc.JdbcBatchWriter(spark, JdbcTarget("jdbc:x", "products", PRODUCTS), str(tmp_path), connect=lambda: None)
    upserts, keys, letters = writer.split(c)
    assert [r.product_id for r in upserts.collect()] == [2]
    assert [r.product_id for r in keys.collect()] == [3]
    assert sorted((r.offset, r.error_type) for r in letters.collect()) == [(1, "CONSTRAINT_VIOLATION"), (4, "INVALID_PRICE")]
