"""Compaction to the latest change per key, the upsert/delete split and keyed merges."""

from random import Random

import pytest
from pyspark.sql import functions as F

from replicant.operators.changes import latest_per_key, split_actions
from replicant.operators.merge import apply_changes, apply_deletes, apply_upserts, delete_keys, upsert_rows
from replicant.presets import INVENTORY, PRODUCTS

SCHEMA = "op string, inventory_id bigint, product_id bigint, warehouse_id bigint, quantity int, updated_at timestamp, partition int, offset bigint"


def changes(spark, rows):
    full = [(op, k, 1, 1, 5, None, 0, off) for k, op, off in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.mark.parametrize("seed", [3, 8])
def test_the_last_change_of_each_key_stays_whatever_its_operation(spark, seed):
    random = Random(seed)
    log = [(random.randrange(30), random.choice("rcud"), offset) for offset in range(0, 600, 3)]
    last = {key: (key, op, offset) for key, op, offset in log}
    random.shuffle(log)
    got = latest_per_key(changes(spark, log), "inventory_id").select("inventory_id", "op", "offset").collect()
    assert sorted(map(tuple, got)) == sorted(last.values())


def test_equal_offsets_break_by_partition_and_copies_count_once(spark):
    rows = [("u", 1, 1, 1, 1, None, 0, 5), ("u", 1, 1, 1, 2, None, 1, 5), ("u", 1, 1, 1, 2, None, 1, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = latest_per_key(df, "inventory_id").collect()
    assert len(out) == 1 and out[0]["partition"] == 1 and out[0]["quantity"] == 2


def test_split_actions(spark):
    df = changes(spark, [(1, "u", 1), (2, "d", 2), (3, "r", 3)])
    got = {r["inventory_id"]: r for r in split_actions(df, INVENTORY).collect()}
    assert got[1]["action"] == "upsert" and got[1]["quantity"] == 5
    assert got[2]["action"] == "delete" and got[2]["quantity"] is None and got[2]["product_id"] is None
    assert got[3]["action"] == "upsert"


PRODUCT_SCHEMA = "product_id bigint, name string, category string, price decimal(10,2), is_active boolean, updated_at timestamp"


def test_merges_are_idempotent(spark):
    target = spark.createDataFrame([(1, "a", "x", None, True, None), (2, "b", "y", None, True, None)], PRODUCT_SCHEMA)
    latest = spark.createDataFrame(
        [("d", 1, None, None, None, None, None, 0, 5), ("u", 3, "c", None, None, None, None, 0, 6),
         ("c", 2, None, "z", None, False, None, 0, 7), ("d", 99, None, None, None, None, None, 0, 8)],
        "op string, " + PRODUCT_SCHEMA + ", partition int, offset bigint")
    once = apply_changes(target, latest, PRODUCTS)
    twice = apply_changes(once, latest, PRODUCTS)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert [r[0] for r in rows] == [2, 3]
    assert rows[0][1] is None and rows[0][2] == "z"
    d = apply_deletes(target, delete_keys(latest, PRODUCTS), PRODUCTS)
    assert sorted(r[0] for r in apply_deletes(d, delete_keys(latest, PRODUCTS), PRODUCTS).collect()) == [2]
    u = apply_upserts(target, upsert_rows(latest, PRODUCTS), PRODUCTS)
    assert sorted(r[0] for r in u.collect()) == [1, 2, 3]
    empty = latest.filter(F.lit(False))
    assert apply_deletes(target, delete_keys(empty, PRODUCTS), PRODUCTS).count() == 2
