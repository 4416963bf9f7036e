"""Classification of change events: the rule order of each table."""

import pytest

from replicant.operators.validate import classify, route
from replicant.presets import INVENTORY, PRODUCTS, WAREHOUSES
from replicant.sources.envelope import decode_envelope

from helpers import envelope, inventory_row, log_frame, product_row, record, warehouse_row

INV = "erp.public.inventory"
PRD = "erp.public.products"
WHS = "erp.public.warehouses"


def classify_values(spark, entity, topic, values):
    rows = [record(topic, 100 + i, v) for i, v in enumerate(values)]
    c = classify(decode_envelope(log_frame(spark, rows), entity), entity)
    return {r["offset"] - 100: r for r in c.collect()}


def test_each_entity_accepts_its_own_rows_and_checks_their_times(spark):
    for entity, topic, row in ((INVENTORY, INV, inventory_row), (PRODUCTS, PRD, product_row), (WAREHOUSES, WHS, warehouse_row)):
        out = classify_values(spark, entity, topic, [
            envelope("c", None, row()), envelope("u", row(), row(updated_at="soon")), envelope("d", row(updated_at="soon"), None)])
        assert [out[i]["error_type"] for i in range(3)] == [None, "INVALID_UPDATED_AT", None]


def test_texts_of_another_type_are_null_and_do_not_fail_the_record(spark):
    out = classify_values(spark, PRODUCTS, PRD, [
        envelope("u", None, product_row(price=12.5, updated_at=1773000000000)),
        envelope("u", None, product_row(name={"a": 1}, category=True)),
        envelope(7, None, product_row()),
    ])
    assert [out[i]["error_type"] for i in range(3)] == [None, None, "INVALID_OPERATION"]
    assert (out[0]["price"], out[0]["updated_at"], out[1]["name"], out[1]["category"]) == (None,) * 4


def test_anything_beside_the_object_makes_a_payload_malformed(spark):
    good = envelope("u", None, product_row())
    out = classify_values(spark, PRODUCTS, PRD, [good + " more", good + good, f"{good},{good}", f" {good}\n"])
    assert [out[i]["error_type"] for i in range(4)] == ["MALFORMED_PAYLOAD"] * 3 + [None]


def test_inventory_missing_rules_in_order(spark):
    values = [
        envelope("u", None, inventory_row(inventory_id=None)),
        envelope("u", None, inventory_row(product_id=None, warehouse_id=None)),
        envelope("u", None, inventory_row(warehouse_id=None, quantity=None)),
        envelope("u", None, inventory_row(quantity=None, updated_at="junk")),
        envelope("u", None, inventory_row(quantity=-1, updated_at="junk")),
        envelope("u", None, inventory_row(quantity=0)),
        envelope("d", inventory_row(quantity=None, product_id=None), None),
        envelope("r", None, inventory_row(updated_at=None)),
    ]
    out = classify_values(spark, INVENTORY, INV, values)
    assert [out[i]["error_type"] for i in range(8)] == [
        "MISSING_INVENTORY_ID", "MISSING_PRODUCT_ID", "MISSING_WAREHOUSE_ID", "MISSING_QUANTITY",
        "NEGATIVE_QUANTITY", None, None, None]


def test_null_op_with_images_is_invalid_operation(spark):
    out = classify_values(spark, INVENTORY, INV, [envelope(None, None, inventory_row())])
    assert out[0]["error_type"] == "INVALID_OPERATION"


@pytest.mark.parametrize("op", ["U", " u", "update", "D", ""])
def test_operation_codes_are_exact(spark, op):
    out = classify_values(spark, INVENTORY, INV, [envelope(op, None, inventory_row())])
    assert out[0]["error_type"] == "INVALID_OPERATION"


def test_undecodable_payloads_are_malformed(spark):
    values = [None, "", '{"op":', "[]", "null", "{}", '{"schema":{},"payload":' + envelope("u", None, inventory_row()) + "}"]
    out = classify_values(spark, INVENTORY, INV, values)
    assert all(out[i]["error_type"] == "MALFORMED_PAYLOAD" for i in range(len(values)))
    assert out[0]["raw_value"] is None


def test_wrong_types_null_only_that_field(spark):
    after = inventory_row()
    after["quantity"] = "5"
    out = classify_values(spark, INVENTORY, INV, [
        envelope("u", None, after),
        '{"op":"u","after":{}}',
        '{"op":"u","before":null,"after":{"inventory_id":"7","product_id":1,"warehouse_id":1,"quantity":1}}',
    ])
    assert out[0]["error_type"] == "MISSING_QUANTITY" and out[0]["inventory_id"] == 71
    assert out[1]["error_type"] == "MISSING_INVENTORY_ID"
    assert out[2]["error_type"] == "MISSING_INVENTORY_ID"


def test_keys_fall_back_to_before_for_any_op(spark):
    before = inventory_row(inventory_id=10, product_id=7, warehouse_id=8)
    after = inventory_row(inventory_id=None, product_id=None, warehouse_id=None)
    out = classify_values(spark, INVENTORY, INV, [envelope("u", before, after)])
    assert (out[0]["inventory_id"], out[0]["product_id"], out[0]["warehouse_id"]) == (10, 7, 8)
    assert out[0]["error_type"] is None


def test_product_nulls_and_negative_prices_are_valid(spark):
    out = classify_values(spark, PRODUCTS, PRD, [
        envelope("u", None, product_row(price=None, updated_at=None)),
        envelope("u", None, product_row(price="-3.00")),
        envelope("u", None, {**product_row(), "is_active": "yes"}),
        envelope("u", None, product_row(price="99999999.995")),
        envelope("d", {"product_id": 4}, None),
    ])
    assert [out[i]["error_type"] for i in range(5)] == [None, None, None, "INVALID_PRICE", None]
    assert out[2]["is_active"] is None


def test_route_is_disjoint_and_complete(spark, small):
    from replicant.plans import pipeline
    c = pipeline.classified(spark, small, INVENTORY)
    ok, bad = route(c)
    assert ok.count() + bad.count() == c.count()
    assert ok.join(bad, ["partition", "offset"], "left_semi").count() == 0
