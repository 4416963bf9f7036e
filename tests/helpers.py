"""Builders for small change-log records used across the tests."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

from replicant.sources.logs import LOG_SCHEMA

ARRIVAL = datetime(2026, 3, 4, 5, 6, 7, tzinfo=timezone.utc)
STAMP = "2026-03-04T05:06:00Z"


def envelope(op=None, before=None, after=None, **extra) -> str:
    return json.dumps({"op": op, "before": before, "after": after} | extra)


def record(topic, offset, value, partition=0, key=None, ts=ARRIVAL):
    key, value = (None if text is None else text.encode() for text in (key, value))
    return (offset, partition, topic, key, value, ts)


def log_frame(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


# Row images invented for the tests; arguments replace single members.
def inventory_row(**members):
    return {"inventory_id": 71, "product_id": 8, "warehouse_id": 4, "quantity": 12, "updated_at": STAMP} | members


def product_row(**members):
    return {"product_id": 8, "name": "Oak shelf", "category": "Furniture", "price": "49.90", "is_active": True, "updated_at": STAMP} | members


def warehouse_row(**members):
    return {"warehouse_id": 4, "name": "North quay", "location": "Turku", "is_active": True, "updated_at": STAMP} | members


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (columns by name)."""
    columns = sorted(a.columns)
    return columns == sorted(b.columns) and Counter(map(tuple, a.select(*columns).collect())) == Counter(map(tuple, b.select(*columns).collect()))
