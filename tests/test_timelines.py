"""Jobs on past states, receipts and corrections, against plain computations over the collected records."""

from collections import defaultdict
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import same_rows
from replicant.operators import timeline
from replicant.operators.validate import valid
from replicant.plans import history, merges, pipeline, reconcile, tables, timelines
from replicant.presets import ENTITIES, INVENTORY, PRODUCTS, WAREHOUSES
from replicant.streaming import replicate as rep


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def records(spark, folder, entity):
    """Per key: (timestamp, offset, partition, row or None) of the export and of all valid records."""
    found = defaultdict(list)
    for row in tables.dump(spark, folder, entity).collect():
        found[row[entity.key]].append((datetime.min, -1, -1, row.asDict()))
    columns = [F.col(f.name).cast(f.stored_type).alias(f.name) for f in entity.fields]
    for row in valid(pipeline.classified(spark, folder, entity)).select("timestamp", "offset", "partition", "op", *columns).collect():
        found[row[entity.key]].append((row.timestamp, row.offset, row.partition, None if row.op == "d" else row.asDict()))
    return found


def state(own, upto):
    """The row in force after all records received by an instant; None if it is not live."""
    seen = [r for r in own if r[0] <= upto]
    return max(seen, key=lambda r: r[1:3])[3] if seen else None


def test_orphan_periods_match_a_replay(spark, folder):
    rows, parents = records(spark, folder, INVENTORY), {e: records(spark, folder, e) for e in (PRODUCTS, WAREHOUSES)}
    want = set()
    for key, own in rows.items():
        for entity, missing in ((PRODUCTS, "product"), (WAREHOUSES, "warehouse")):
            named = {r[3][entity.key] for r in own if r[3]}
            times = sorted({r[0] for r in own} | {r[0] for p in named for r in parents[entity].get(p, [])} | {datetime.min})
            absent = None
            for at in [*times, None]:
                now = at and state(own, at)
                parent = now[entity.key] if now else None
                if parent is not None and state(parents[entity].get(parent, []), at) is not None:
                    parent = None
                if absent is not None and (at is None or absent[0] != parent):
                    want.add((key, missing, absent[0], None if absent[1] == datetime.min else absent[1], at))
                    absent = None
                if parent is not None and absent is None:
                    absent = (parent, at)
    found = [tuple(r) for r in timelines.orphan_periods(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    lasting = {(r[0], r[1]) for r in found if r[4] is None}
    assert lasting == {(r.inventory_id, r.missing) for r in merges.orphan_inventory_rows(spark, folder).collect()}


def test_many_absences_of_one_parent_are_each_met_once(spark):
    absent = [(1, 10 * i, 10 * i + 4) for i in range(40)] + [(1, 900, None), (2, timeline.BEGINNING, 7)]
    spans = [("a", 1, timeline.BEGINNING, None), ("b", 1, 12, 33), ("c", 1, 14, 20), ("d", 2, 3, 9), ("e", 3, 0, None), ("f", 1, 5, 899), ("g", 1, 395, 1000)]
    found = timeline.overlaps(spark.createDataFrame(spans, "id string, k long, since long, until long"),
                              spark.createDataFrame(absent, "k long, since long, until long"), "k", 0, 1000).collect()
    big = 1 << 62
    want = [(i, k, max(s, a), None if min(u or big, b or big) == big else min(u or big, b or big))
            for i, k, s, u in spans for key, a, b in absent if k == key and s < (b or big) and a < (u or big)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_fifo_units_are_those_received_last(spark, folder):
    stock = {r.inventory_id: r for r in pipeline.replica(spark, folder, INVENTORY).collect()}
    receipts = defaultdict(list)
    prices = {r.product_id: r.price for r in tables.dump(spark, folder, PRODUCTS).collect()}
    for r in pipeline.unique_dump(spark, folder, INVENTORY).collect():
        receipts[r.inventory_id].append((-1, -1, r.quantity, None, prices.get(r.product_id)))
    for r in history.stock_movement_ledger(spark, folder).collect():
        receipts[r.inventory_id].append((r.offset, r.partition, r.delta, r.moved_at, r.price))
    want = set()
    for key, row in stock.items():
        wanted = row.quantity
        for offset, partition, units, at, price in sorted(receipts[key], key=lambda r: r[:2], reverse=True):
            taken = min(wanted, units)
            if taken > 0:
                want.add((key, partition, offset, row.product_id, row.warehouse_id, at, taken, price, None if price is None else taken * price))
                wanted -= taken
        assert wanted == 0
    assert {tuple(r) for r in history.fifo_stock_value(spark, folder).collect()} == want


def test_daily_facts_show_each_day_as_it_was(spark, folder):
    facts = timelines.stock_star_schema(spark, folder)
    per_day = facts.groupBy("day", "warehouse_id").agg(F.count("*").alias("live_rows"), F.sum("quantity").alias("total_quantity"))
    assert same_rows(per_day, history.daily_stock_levels(spark, folder))
    rows = facts.collect()
    products, warehouses = records(spark, folder, PRODUCTS), records(spark, folder, WAREHOUSES)
    for row in rows:
        end = datetime.combine(row.day, time()) + timedelta(days=1, microseconds=-1)
        product, warehouse = state(products.get(row.product_id, []), end) or {}, state(warehouses.get(row.warehouse_id, []), end) or {}
        assert [row.product_name, row.category, row.price] == [product.get(c) for c in ("name", "category", "price")]
        assert [row.warehouse_name, row.location] == [warehouse.get(c) for c in ("name", "location")]
        assert row.stock_value == (None if row.price is None else row.quantity * row.price)
    assert len({(r.day, r.inventory_id) for r in rows}) == len(rows)


def test_repaired_replicas_equal_the_later_exports(spark, folder, tmp_path):
    layout = rep.Layout(str(tmp_path))
    events = reconcile.repair(spark, folder, layout).collect()
    wrong = {(ENTITIES[r.entity].topic, r.row_id, {"missing_in_replica": "c", "missing_in_export": "d", "differs": "u"}[r.difference])
             for r in reconcile.replica_reconciliation(spark, folder).collect()}
    assert {(r.topic, r.row_id, r.op) for r in events} == wrong and len(events) == len(wrong) > 0
    for entity in ENTITIES.values():
        later = reconcile.later_export(spark, folder, entity)
        left = reconcile.corrections(rep.read_replica(spark, entity, layout), later, entity)
        assert left.count() == 0, entity.name
