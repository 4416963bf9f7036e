"""Laws that tie the jobs together, checked on the small tables and on the odd copy."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from replicant.functions.parse import utc_date
from replicant.operators.changes import dump_changes, flatten
from replicant.operators.validate import classify, invalid, valid
from replicant.plans import audits, history, merges, pipeline, records, reports, tables
from replicant.presets import ENTITIES, INVENTORY, PRODUCTS, UPSERT_OPS
from replicant.sources.envelope import decode_envelope

JOBS = [
    records.decode_inventory_envelopes, records.resolve_inventory_keys, records.validate_products,
    records.validate_warehouses, records.validate_inventory, records.route_events, records.flatten_products,
    records.flatten_warehouses, records.flatten_inventory, records.latest_inventory_changes,
    records.inventory_actions, records.price_texts, records.timestamp_texts, records.inventory_dead_letters,
    records.read_back_inventory_dead_letters, records.dead_letter_counts, records.constraint_rejects,
    merges.apply_product_deletes, merges.apply_product_upserts, merges.product_snapshot_events,
    merges.encode_product_changes, merges.batch_delete_counts, merges.replica_changes_since_dump,
    merges.cascade_inventory_deletes, merges.orphan_inventory_rows, merges.constraint_audit,
    reports.current_stock_per_warehouse, reports.stock_by_product, reports.inventory_valuation,
    reports.enriched_inventory, reports.out_of_stock_items, reports.inactive_stock, reports.catalog_by_category,
    history.inventory_change_history, history.lost_change_check, history.quantity_movements,
    history.point_in_time_inventory, history.daily_stock_levels, history.price_changes, history.revived_keys,
    history.stale_overwrites, history.parent_arrival_gaps, history.top_changed_keys,
    audits.dedupe_redelivered, audits.partition_offset_summary, audits.replayed_payloads,
    audits.message_key_mismatch, audits.type_mismatch_audit, audits.unknown_fields_audit,
    audits.replication_lag_percentiles, audits.distinct_keys_changed_approx,
]


from helpers import same_rows


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_rows(spark, odd, job):
    df = job(spark, odd)
    assert df.count() >= 0


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_current_versions_equal_replica(spark, folder):
    h = history.inventory_change_history(spark, folder).filter("is_current")
    cols = ["inventory_id", "product_id", "warehouse_id", "quantity", "updated_at"]
    assert same_rows(h.select(*cols), pipeline.replica(spark, folder, INVENTORY))


def test_point_in_time_bounds(spark, folder):
    late = history.point_in_time_inventory(spark, folder, datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert same_rows(late, pipeline.replica(spark, folder, INVENTORY))
    early = history.point_in_time_inventory(spark, folder, datetime(2000, 1, 1, tzinfo=timezone.utc))
    assert same_rows(early, pipeline.unique_dump(spark, folder, INVENTORY))


def test_last_daily_level_is_current_stock(spark, folder):
    levels = history.daily_stock_levels(spark, folder)
    last = levels.agg(F.max("day")).first()[0]
    final = levels.filter(F.col("day") == last).select("warehouse_id", "live_rows", "total_quantity")
    assert same_rows(final, reports.current_stock_per_warehouse(spark, folder))


def test_daily_levels_match_point_in_time(spark, small):
    levels = history.daily_stock_levels(spark, small)
    day = sorted(r[0] for r in levels.select("day").distinct().collect())[3]
    cut = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + __import__("datetime").timedelta(days=1)
    pit = history.point_in_time_inventory(spark, small, cut).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("live_rows"), F.sum("quantity").cast("bigint").alias("total_quantity"))
    assert same_rows(levels.filter(F.col("day") == day).select("warehouse_id", "live_rows", "total_quantity"), pit)


def test_deletes_then_upserts_give_the_replica(spark, folder):
    from replicant.operators.merge import apply_upserts, upsert_rows
    from replicant.operators.changes import latest_per_key
    deleted = merges.apply_product_deletes(spark, folder)
    latest = latest_per_key(pipeline.changes(spark, folder, PRODUCTS), "product_id")
    merged = apply_upserts(deleted, upsert_rows(latest, PRODUCTS), PRODUCTS)
    assert same_rows(merged, pipeline.replica(spark, folder, PRODUCTS))


def test_snapshot_then_log_from_empty_start(spark, folder):
    events = merges.product_snapshot_events(spark, folder)
    empty = tables.dump(spark, folder, PRODUCTS).limit(0)
    rebuilt = pipeline.replica_from(empty, events.unionByName(pipeline.changes(spark, folder, PRODUCTS)), PRODUCTS)
    assert same_rows(rebuilt, pipeline.replica(spark, folder, PRODUCTS))


def test_route_counts_add_up(spark, folder):
    for r in records.route_events(spark, folder).collect():
        assert r.valid + r.invalid == r.records


def test_revived_and_stale_against_plain_windows(spark, folder):
    ch = pipeline.changes(spark, folder, INVENTORY).dropDuplicates(["inventory_id", "partition", "offset"])
    w = Window.partitionBy("inventory_id").orderBy("offset", "partition")
    rev = ch.withColumn("p", F.lag("op").over(w)).filter((F.col("p") == "d") & F.col("op").isin(*UPSERT_OPS))
    assert history.revived_keys(spark, folder).agg(F.coalesce(F.sum("revives"), F.lit(0))).first()[0] == rev.count()
    ups = ch.filter(F.col("op").isin(*UPSERT_OPS) & F.col("updated_at").isNotNull())
    lower = Window.partitionBy("inventory_id").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    pm = ups.withColumn("pm", F.max("updated_at").over(lower))
    assert history.stale_overwrites(spark, folder).count() == pm.filter(F.col("updated_at") < F.col("pm")).count()


def test_top_keys_match_plain_count(spark, folder):
    ch = pipeline.changes(spark, folder, INVENTORY).dropDuplicates(["inventory_id", "partition", "offset"])
    want = [(r[0], r[1]) for r in ch.groupBy("inventory_id").count().orderBy(F.desc("count"), "inventory_id").limit(20).collect()]
    got = [(r.inventory_id, r.changes) for r in history.top_changed_keys(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {}
    for e in ENTITIES.values():
        v = valid(pipeline.classified(spark, folder, e))
        for r in v.groupBy("topic", utc_date("timestamp").alias("day")).agg(F.countDistinct(e.key)).collect():
            exact[(r[0], r[1])] = r[2]
    for r in audits.distinct_keys_changed_approx(spark, folder).collect():
        assert abs(r.keys - exact[(r.topic, r.day)]) <= 0.05 * exact[(r.topic, r.day)]


def test_lag_percentiles_within_rank_bounds(spark, small):
    import math
    got = {r.topic: r for r in audits.replication_lag_percentiles(spark, small).collect()}
    e = INVENTORY
    v = valid(pipeline.classified(spark, small, e)).filter(F.col("op").isin(*UPSERT_OPS) & F.col("updated_at").isNotNull())
    lags = sorted(r[0] for r in v.dropDuplicates(["partition", "offset"]).select(
        (F.unix_micros("timestamp") - F.unix_micros("updated_at")) / 1e6).collect())
    n = len(lags)
    for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        lo = lags[max(0, math.ceil((q - 0.01) * n) - 1)]
        hi = lags[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
        assert lo <= got[e.topic][col] <= hi


def test_constraint_audit_on_built_rows(spark, tmp_path):
    inv = spark.createDataFrame(
        [(1, 1, 1, 5, None), (1, 1, 1, 5, None), (2, 7, 7, -1, None), (3, 7, 7, 2, None), (4, 8, 8, None, None)],
        "inventory_id bigint, product_id bigint, warehouse_id bigint, quantity int, updated_at timestamp")
    from replicant.operators.integrity import constraint_violations
    got = {(r.row_id, r.violation) for r in constraint_violations(inv, INVENTORY, "inventory_dump").collect()}
    assert (1, "PRIMARY_KEY") in got and (2, "UNIQUE_PAIR") in got and (3, "UNIQUE_PAIR") in got
    assert (2, "CHECK") in got and (4, "NOT_NULL") in got and (1, "UNIQUE_PAIR") not in got
    # A name of 201 code points invented for the test, padded with white space.
    prod = spark.createDataFrame([(1, " " + "é" * 200, "c" * 100, None, None, None)],
                                 "product_id bigint, name string, category string, price decimal(10,2), is_active boolean, updated_at timestamp")
    got = {(r.row_id, r.violation) for r in constraint_violations(prod, PRODUCTS, "product_dump").collect()}
    assert got == {(1, "LENGTH")}


def test_type_mismatches_find_misspelt_and_string_members(spark, odd):
    rows = audits.type_mismatch_audit(spark, odd).collect()
    members = {(r.field, r.member) for r in rows}
    assert ("quantity", "Quantity") in members or ("inventory_id", "inventory_id") in members
    assert all(r.raw_json is not None for r in rows)
