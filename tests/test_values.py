"""Jobs over small logs written for the test, with the rows that they must return."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from helpers import ARRIVAL, envelope, inventory_row, log_frame, product_row, record, warehouse_row
from replicant.plans import audits, history, merges, reconcile, records, redrive, tables
from replicant.presets import ENTITIES, INVENTORY, PRODUCTS, WAREHOUSES
from replicant.sources.logs import dump_schema

INV, PRD, WHS = INVENTORY.topic, PRODUCTS.topic, WAREHOUSES.topic


@pytest.fixture
def folder(spark, tmp_path):
    """Writes a data folder; logs and exports not given are empty."""
    def write(logs=None, exports=None, later=None):
        for e in ENTITIES.values():
            log_frame(spark, (logs or {}).get(e, [])).write.parquet(tables.log_path(str(tmp_path), e))
            for rows, suffix in ((exports, ""), (later, "_later")):
                frame = spark.createDataFrame((rows or {}).get(e, []), dump_schema(e))
                frame.write.parquet(tables.table_path(str(tmp_path), tables.DUMP_TABLES[e.name] + suffix))
        return str(tmp_path)
    return write


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def at(hours):
    return ARRIVAL + timedelta(hours=hours)


def naive(moment):
    return moment.replace(tzinfo=None)


def test_message_keys_that_disagree_with_the_images(spark, folder):
    change = envelope("u", None, inventory_row())
    log = [record(INV, 1, change, key='{"inventory_id":71}'), record(INV, 2, change, key='{"inventory_id":72}'),
           record(INV, 3, change), record(INV, 4, "junk", key='{"inventory_id":71}'), record(INV, 5, "junk")]
    found = audits.message_key_mismatch(spark, folder({INVENTORY: log}))
    assert rows(found, "offset", "reason") == [(2, "different"), (3, "no_message_key"), (4, "no_image_key")]


def test_unknown_and_mistyped_members(spark, folder):
    log = [record(INV, 1, envelope("u", None, inventory_row(Quantity=3, shelf="a"))), record(INV, 2, envelope("u", None, inventory_row(quantity="5", shelf=None)))]
    data = folder({INVENTORY: log + log[:1]})
    assert rows(audits.unknown_fields_audit(spark, data), "image", "member", "records") == [("after", "Quantity", 1), ("after", "shelf", 2)]
    assert rows(audits.type_mismatch_audit(spark, data), "offset", "member", "raw_json") == [(2, "quantity", '"5"')]


def test_members_are_read_from_object_images_of_object_payloads_only(spark, folder):
    # Made up for the test: payloads and images of every other JSON type, and broken ones.
    payloads = [None, "", "null", "7", "junk", '[{"after":{"x":1}}]', '{"after":{"x":1}', '{"after":{"x":1,"x":2}}', "{}",
                *(f'{{"before":{image},"after":{{"{i}":null}}}}' for i, image in enumerate(("null", "7", '"x"', '[{"x":1}]', "{}", '{"x":{"y":1}}')))]
    data = folder({INVENTORY: [record(INV, i, payload) for i, payload in enumerate(payloads)]})
    assert rows(audits.unknown_fields_audit(spark, data), "image", "member", "records") == [*(("after", str(i), 1) for i in range(6)), ("before", "x", 1)]


def test_payloads_sent_again_later(spark, folder):
    first, other = envelope("u", None, inventory_row()), envelope("u", None, inventory_row(quantity=1))
    log = [record(INV, 1, first), record(INV, 1, first), record(INV, 2, other), record(INV, 9, first), record(INV, 10, "junk"), record(INV, 11, "junk")]
    found = audits.replayed_payloads(spark, folder({INVENTORY: log}))
    assert rows(found, "partition", "first_offset", "last_offset", "occurrences", "inventory_id") == [(0, 1, 9, 2, 71)]


def test_parents_that_arrive_after_their_children(spark, folder):
    children = [record(INV, 1, envelope("c", None, inventory_row())), record(INV, 2, envelope("u", None, inventory_row()), ts=at(1)),
                record(INV, 3, envelope("u", None, inventory_row()), ts=at(3))]
    found = history.parent_arrival_gaps(spark, folder({INVENTORY: children, PRODUCTS: [record(PRD, 4, envelope("c", None, product_row()), ts=at(2))]}))
    assert rows(found, "product_id", "early_changes", "gap_seconds") == [(8, 2, 7200)]


def test_deletes_that_end_a_day(spark, folder):
    log = [record(PRD, 1, envelope("c", None, product_row())), record(PRD, 2, envelope("d", product_row(), None)),
           record(PRD, 3, envelope("c", None, product_row()), ts=at(24)), record(PRD, 4, envelope("d", product_row(product_id=9), None), ts=at(24))]
    found = merges.batch_delete_counts(spark, folder({PRODUCTS: log}))
    assert [(e, str(day), n) for e, day, n in rows(found, "entity", "batch_date", "delete_keys")] == [("products", "2026-03-04", 1), ("products", "2026-03-05", 1)]


def test_upserts_beyond_the_target_limits_are_sent_to_the_dead_letters(spark, folder):
    # Names and categories that are too long, made up for the test.
    log = [record(PRD, 1, envelope("u", None, product_row(name="n" * 201, category="c" * 101))), record(PRD, 2, envelope("u", None, product_row(name="ñ" * 200))),
           record(PRD, 3, envelope("d", product_row(name="n" * 201), None))]
    data = folder({PRODUCTS: log, INVENTORY: [record(INV, 4, envelope("u", None, inventory_row(updated_at=None)))]})
    assert rows(records.constraint_rejects(spark, data), "topic", "offset", "error_type", "rule") == [
        (INV, 4, "CONSTRAINT_VIOLATION", "updated_at"), (PRD, 1, "CONSTRAINT_VIOLATION", "name")]


def test_stockouts_last_until_the_next_version_with_units(spark, folder):
    steps = [("u", 0), ("u", 0), ("u", 5), ("u", 0), ("d", 0), ("u", 3), ("c", 0)]
    log = [record(INV, i, envelope(op, inventory_row() if op == "d" else None, None if op == "d" else inventory_row(quantity=n)), ts=at(i)) for i, (op, n) in enumerate(steps)]
    found = history.stockout_periods(spark, folder({INVENTORY: log + log[:3]}, {INVENTORY: [(71, 8, 4, 0, None), (72, 8, 4, 2, None)]}))
    assert found.orderBy("start_offset").collect() == [
        (71, -1, None, 2, naive(at(2)), "restock"), (71, 3, naive(at(3)), 4, naive(at(4)), "delete"), (71, 6, naive(at(6)), None, None, None)]


def test_warehouse_versions_and_stale_overwrites(spark, folder):
    times = ["2026-03-04T02:00:00Z", "2026-03-04T04:00:00Z", "2026-03-04T03:00:00Z"]
    log = [record(WHS, i, envelope("u", None, warehouse_row(updated_at=t))) for i, t in enumerate(times)] + [record(WHS, 3, envelope("d", warehouse_row(), None))]
    export = {WAREHOUSES: [(4, "Old", None, True, datetime(2027, 1, 1))]}
    found = history.warehouse_history(spark, folder({WAREHOUSES: log}, export)).orderBy("version_offset")
    assert [tuple(r) for r in found.select("partition", "version_offset", "op", "name", "next_offset", "is_current", "is_stale").collect()] == [
        (-1, -1, "r", "Old", 0, False, False), (0, 0, "u", "North quay", 1, False, False), (0, 1, "u", "North quay", 2, False, False),
        (0, 2, "u", "North quay", 3, False, True), (0, 3, "d", None, None, False, False)]


def test_replicas_are_held_against_the_later_export(spark, folder):
    log = [record(WHS, 1, envelope("u", None, warehouse_row(warehouse_id=1))), record(WHS, 2, envelope("u", None, warehouse_row(warehouse_id=1, updated_at="soon")))]
    same, stamp = (2, "Two", None, True, None), datetime(2026, 3, 4, 5, 6)
    data = folder({WAREHOUSES: log}, {WAREHOUSES: [same, (3, "Three", None, True, None)]},
                  {WAREHOUSES: [same, same, (1, "north quay", "Turku", False, stamp), (4, "Four", None, None, None)]})
    assert rows(reconcile.replica_reconciliation(spark, data), "entity", "row_id", "difference", "differing_columns", "last_rejected") == [
        ("warehouses", 1, "differs", "name,is_active", True), ("warehouses", 3, "missing_in_export", None, False), ("warehouses", 4, "missing_in_replica", None, False)]


def test_wrapped_envelopes_are_recovered_at_their_own_position(spark, folder):
    def wrapped(text):
        return '{"schema": {}, "payload": ' + text + "}"
    price = envelope("u", None, product_row(price="7.10"))
    log = [record(PRD, 1, wrapped(price)), record(PRD, 1, wrapped(price)), record(PRD, 2, envelope("u", None, product_row(price="x"))),
           record(PRD, 3, wrapped(envelope("u", None, product_row(product_id=9)))), record(PRD, 4, envelope("d", product_row(product_id=9), None)),
           record(PRD, 5, wrapped('"text"')), record(PRD, 6, wrapped(envelope("q", None, product_row()))), record(PRD, 7, None)]
    found = redrive.dead_letter_redrive(spark, folder({PRODUCTS: log}))
    assert rows(found, "offset", "first_error", "new_error", "row_id", "outcome") == [
        (1, "MALFORMED_PAYLOAD", None, 8, "applied"), (2, "INVALID_PRICE", "INVALID_PRICE", 8, "rejected"),
        (3, "MALFORMED_PAYLOAD", None, 9, "superseded"), (5, "MALFORMED_PAYLOAD", "MALFORMED_PAYLOAD", None, "rejected"),
        (6, "MALFORMED_PAYLOAD", "INVALID_OPERATION", 8, "rejected"), (7, "MALFORMED_PAYLOAD", "MALFORMED_PAYLOAD", None, "rejected")]


def test_movements_are_valued_at_the_price_known_on_arrival(spark, folder):
    stock = [record(INV, 1, envelope("u", None, inventory_row(quantity=15)), ts=at(1)), record(INV, 2, envelope("u", None, inventory_row(quantity=11)), ts=at(3)),
             record(INV, 3, envelope("u", None, inventory_row(quantity=12)), ts=at(30)), record(INV, 4, envelope("d", inventory_row(quantity=12), None), ts=at(60)),
             record(INV, 5, envelope("c", None, inventory_row(product_id=99, quantity=2)), ts=at(61))]
    # The change at position 6 was received after the one at 7, and does not replace it.
    prices = [record(PRD, 5, envelope("u", None, product_row(price="2.00")), ts=at(3)), record(PRD, 7, envelope("u", None, product_row(price="3.00")), ts=at(4)),
              record(PRD, 6, envelope("u", None, product_row(price="9.00")), ts=at(5)), record(PRD, 8, envelope("d", product_row(), None), ts=at(50))]
    data = folder({INVENTORY: stock + stock[:1], PRODUCTS: prices}, {INVENTORY: [(71, 8, 4, 10, None)], PRODUCTS: [(8, "Shelf", None, Decimal("1.50"), True, None)]})
    assert rows(history.stock_movement_ledger(spark, data), "offset", "product_id", "delta", "price", "value") == [
        (1, 8, 5, Decimal("1.50"), Decimal("7.50")), (2, 8, -4, Decimal("2.00"), Decimal("-8.00")), (3, 8, 1, Decimal("3.00"), Decimal("3.00")),
        (4, 8, -12, None, None), (5, 99, 2, None, None)]
