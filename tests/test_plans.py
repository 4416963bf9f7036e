"""Plan shape: one JSON parse, pruned scans, a partial limit before the key shuffle, no Python UDF."""

from replicant.operators import audit
from replicant.plans import pipeline, reports, tables
from replicant.presets import INVENTORY


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_envelope_is_parsed_once(spark, small):
    df = pipeline.changes(spark, small, INVENTORY)
    assert optimized(df).count("from_json") == 1


def test_member_audits_parse_each_payload_once(spark, small):
    log = tables.log(spark, small, INVENTORY)
    for members in (audit.unknown_members(log, INVENTORY), audit.type_mismatches(log, INVENTORY)):
        assert optimized(members).count("parseJson") == 1


def test_replica_shuffles_once_on_key_with_partial_limit(spark, small):
    df = pipeline.replica(spark, small, INVENTORY)
    p = plan(df)
    assert p.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in p
    assert "Python" not in p and "BatchEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(reports.current_stock_per_warehouse(spark, small))
    assert "ReadSchema: struct<inventory_id:bigint,warehouse_id:bigint,quantity:int>" in p or \
        "struct<inventory_id:bigint,warehouse_id:bigint,quantity:int>" in p
    assert "key:binary" not in p
