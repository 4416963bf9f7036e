"""Spark jobs agree with their DuckDB statements on the small tables and the odd copy."""

import decimal
import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from replicant.plans import audits, history, merges, pipeline, records, reports, sql, streams, tables
from replicant.presets import INVENTORY, PRODUCTS, WAREHOUSES

TABLES = ["product_log", "warehouse_log", "inventory_log", "product_dump", "warehouse_dump", "inventory_dump"]

CASES = [
    (records.validate_inventory, sql.VALIDATE_INVENTORY),
    (records.validate_products, sql.VALIDATE_PRODUCTS),
    (records.validate_warehouses, sql.VALIDATE_WAREHOUSES),
    (records.flatten_inventory, sql.FLATTEN_INVENTORY),
    (records.flatten_products, sql.FLATTEN_PRODUCTS),
    (records.flatten_warehouses, sql.FLATTEN_WAREHOUSES),
    (records.latest_inventory_changes, sql.LATEST_INVENTORY_CHANGE),
    (records.route_events, sql.ROUTE_EVENTS),
    (records.dead_letter_counts, sql.DEAD_LETTER_COUNTS),
    (records.price_texts, sql.PRICE_TEXTS),
    (reports.current_stock_per_warehouse, sql.CURRENT_STOCK_PER_WAREHOUSE),
    (reports.stock_by_product, sql.STOCK_BY_PRODUCT),
    (reports.out_of_stock_items, sql.OUT_OF_STOCK_ITEMS),
    (reports.catalog_by_category, sql.CATALOG_BY_CATEGORY),
    (merges.apply_product_deletes, sql.APPLY_PRODUCT_DELETES),
    (merges.constraint_audit, sql.CONSTRAINT_AUDIT),
    (audits.partition_offset_summary, sql.PARTITION_OFFSET_SUMMARY),
    (audits.dedupe_redelivered, sql.DEDUPE_REDELIVERED),
    (records.resolve_inventory_keys, sql.RESOLVE_KEYS),
    (records.inventory_actions, sql.SPLIT_ACTIONS),
    (records.inventory_dead_letters, sql.DEAD_LETTER_RECORDS),
    (records.timestamp_texts, sql.TIMESTAMP_TEXTS),
    (merges.apply_product_upserts, sql.APPLY_PRODUCT_UPSERTS),
    (merges.product_snapshot_events, sql.SNAPSHOT_BOOTSTRAP),
    (merges.replica_changes_since_dump, sql.REPLICA_CHANGES_SINCE_DUMP),
    (merges.cascade_inventory_deletes, sql.CASCADE_DELETES),
    (merges.orphan_inventory_rows, sql.ORPHAN_ROWS),
    (reports.enriched_inventory, sql.ENRICHED_INVENTORY),
    (reports.inventory_valuation, sql.INVENTORY_VALUATION),
    (reports.inactive_stock, sql.INACTIVE_STOCK),
    (history.point_in_time_inventory, sql.POINT_IN_TIME_INVENTORY),
    (history.top_changed_keys, sql.TOP_CHANGED_KEYS),
    (history.inventory_change_history, sql.INVENTORY_CHANGE_HISTORY),
    (history.lost_change_check, sql.LOST_CHANGE_CHECK),
    (history.quantity_movements, sql.QUANTITY_MOVEMENTS),
    (history.revived_keys, sql.REVIVED_KEYS),
    (history.stale_overwrites, sql.STALE_OVERWRITES),
    (history.price_changes, sql.PRICE_CHANGES),
    (streams.batch_backfill, sql.ENTITY_SUMMARY),
    (streams.changes_per_hour, sql.CHANGES_PER_HOUR),
    (streams.dead_letter_rate_per_hour, sql.DEAD_LETTER_RATE_PER_HOUR),
    (streams.stock_by_category, sql.STOCK_BY_CATEGORY),
    (streams.stream_dead_letters, sql.STREAMED_DEAD_LETTERS),
    (records.read_back_inventory_dead_letters, sql.DEAD_LETTERS_READ_BACK),
    (lambda s, d: pipeline.replica(s, d, INVENTORY), sql.INVENTORY_REPLICA),
    (lambda s, d: pipeline.replica(s, d, PRODUCTS), sql.PRODUCT_REPLICA),
    (lambda s, d: pipeline.replica(s, d, WAREHOUSES), sql.WAREHOUSE_REPLICA),
]


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def duck(folder, statement):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables.table_path(folder, t)}')")
    cur = con.execute(statement)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ if hasattr(c[0], "__name__") else str(i) for i, c in enumerate(CASES)])
def test_job_matches_sql(spark, request, where, job, statement):
    folder = request.getfixturevalue(where)
    df = job(spark, folder)
    cols, rows = duck(folder, statement)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    want = Counter(tuple(norm(v) for v in r) for r in rows)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert got == want
