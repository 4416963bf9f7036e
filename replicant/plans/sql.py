"""The core queries restated as DuckDB SQL over the same tables.

Each constant is an independent statement of what a job returns, written
against views named after the tables (``inventory_log``, ``product_dump`` ...).
JSON is decoded with DuckDB's own functions and explicit JSON-type checks, so
these statements share no code path with the Spark jobs; the tests compare
the two.
"""

from __future__ import annotations

from replicant.entity import Entity
from replicant.functions.parse import DECIMAL_TEXT, TIMESTAMP_TEXT
from replicant.presets import INVENTORY, PRODUCTS, WAREHOUSES

_LOG = {"products": "product_log", "warehouses": "warehouse_log", "inventory": "inventory_log"}
_DUMP = {"products": "product_dump", "warehouses": "warehouse_dump", "inventory": "inventory_dump"}


def _ts(expr: str) -> str:
    p = TIMESTAMP_TEXT.replace("'", "''")
    return (f"CASE WHEN regexp_full_match({expr}, '{p}') THEN TRY_CAST("
            f"regexp_extract({expr}, '{p}', 1) || 'T' || coalesce(nullif(regexp_extract({expr}, '{p}', 2), ''), '00:00:00')"
            f" || regexp_extract({expr}, '{p}', 3) || coalesce(nullif(regexp_extract({expr}, '{p}', 4), ''), 'Z')"
            f" AS TIMESTAMPTZ) END")


def _dec(expr: str) -> str:
    p = DECIMAL_TEXT.replace("'", "''")
    return f"CASE WHEN regexp_full_match({expr}, '{p}') THEN TRY_CAST(trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(10,2)) END"


def _member(image: str, name: str, wire: str) -> str:
    path = f"'$.{image}.{name}'"
    t = f"json_type(j, {path})"
    s = f"json_extract_string(j, {path})"
    if wire == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) END"
    if wire == "int":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({s} AS BIGINT) BETWEEN -2147483648 AND 2147483647"
                f" THEN CAST({s} AS INTEGER) END")
    if wire == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({s} AS BOOLEAN) END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"


_RULE_SQL = {
    "MISSING_PRODUCT_ID": "product_id IS NULL",
    "MISSING_WAREHOUSE_ID": "warehouse_id IS NULL",
    "MISSING_QUANTITY": "quantity IS NULL",
    "NEGATIVE_QUANTITY": "quantity < 0",
    "INVALID_PRICE": "price_raw IS NOT NULL AND price IS NULL",
    "INVALID_UPDATED_AT": "updated_at_raw IS NOT NULL AND updated_at IS NULL",
}


def classified(entity: Entity, p: str = "", where: str = "TRUE") -> str:
    """CTEs ending in ``<p>classified``: decoded, resolved, parsed and classified records."""
    decoded = [
        "CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op",
        "coalesce(json_type(j, '$.before') = 'OBJECT', false) AS has_before",
        "coalesce(json_type(j, '$.after') = 'OBJECT', false) AS has_after",
    ]
    for img in ("before", "after"):
        for f in entity.fields:
            decoded.append(f"CASE WHEN json_type(j, '$.{img}') = 'OBJECT' THEN {_member(img, f.name, f.wire_type)} END AS {img[0]}_{f.name}")
    resolved = []
    for f in entity.fields:
        if f.fallback:
            resolved.append(f"coalesce(a_{f.name}, b_{f.name}) AS {f.name}")
        elif f.parse == "decimal":
            resolved += [f"a_{f.name} AS {f.name}_raw", f"{_dec('a_' + f.name)} AS {f.name}"]
        elif f.parse == "timestamp":
            resolved += [f"a_{f.name} AS {f.name}_raw", f"{_ts('a_' + f.name)} AS {f.name}"]
        else:
            resolved.append(f"a_{f.name} AS {f.name}")
    rules = ["WHEN op IS NULL AND NOT has_before AND NOT has_after THEN 'MALFORMED_PAYLOAD'",
             "WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'INVALID_OPERATION'",
             f"WHEN {entity.key} IS NULL THEN 'MISSING_{entity.key.upper()}'"]
    rules += [f"WHEN op IN ('r', 'c', 'u') AND ({_RULE_SQL[r.error_type]}) THEN '{r.error_type}'" for r in entity.rules]
    return f"""{p}raw AS (
  SELECT "offset", "partition", topic, "timestamp", "key", decode(value) AS raw_value FROM {_LOG[entity.name]} WHERE {where}
), {p}env AS (
  SELECT *, CASE WHEN raw_value IS NOT NULL AND json_valid(raw_value) AND json_type(raw_value) = 'OBJECT'
                 THEN raw_value END AS j FROM {p}raw
), {p}decoded AS (
  SELECT *, {', '.join(decoded)} FROM {p}env
), {p}resolved AS (
  SELECT *, {', '.join(resolved)} FROM {p}decoded
), {p}classified AS (
  SELECT *, CASE {' '.join(rules)} END AS error_type FROM {p}resolved
)"""


def flat(entity: Entity, p: str = "") -> str:
    """CTEs ``<p>flat`` (valid changes), ``<p>latest`` (per key) and ``<p>replica`` (export plus log)."""
    cols = ", ".join(f.name for f in entity.fields)
    return f"""{p}flat AS (
  SELECT op, {cols}, "partition", "offset" FROM {p}classified WHERE error_type IS NULL
), {p}latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {entity.key} ORDER BY "offset" DESC, "partition" DESC NULLS LAST) AS rn
                 FROM {p}flat) WHERE rn = 1
), {p}replica_changes AS (
  SELECT 'r' AS op, {cols}, CAST(NULL AS INTEGER) AS "partition", CAST(-1 AS BIGINT) AS "offset" FROM {_DUMP[entity.name]}
  UNION ALL SELECT * FROM {p}flat
), {p}replica AS (
  SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {entity.key} ORDER BY "offset" DESC, "partition" DESC NULLS LAST) AS rn
                 FROM {p}replica_changes) WHERE rn = 1 AND op <> 'd'
)"""


def _with(entity: Entity, body: str) -> str:
    return f"WITH {classified(entity)}, {flat(entity)}\n{body}"


def _with_all(body: str) -> str:
    parts = [f"{classified(e, pre)}, {flat(e, pre)}" for e, pre in ((PRODUCTS, "p_"), (WAREHOUSES, "w_"), (INVENTORY, "i_"))]
    return "WITH " + ", ".join(parts) + "\n" + body


VALIDATE_INVENTORY = _with(INVENTORY, 'SELECT topic, "partition", "offset", op, inventory_id, error_type FROM classified')
VALIDATE_PRODUCTS = _with(PRODUCTS, 'SELECT topic, "partition", "offset", op, product_id, price, updated_at, error_type FROM classified')
VALIDATE_WAREHOUSES = _with(WAREHOUSES, 'SELECT topic, "partition", "offset", op, warehouse_id, updated_at, error_type FROM classified')
FLATTEN_INVENTORY = _with(INVENTORY, "SELECT * FROM flat")
FLATTEN_PRODUCTS = _with(PRODUCTS, "SELECT * FROM flat")
FLATTEN_WAREHOUSES = _with(WAREHOUSES, "SELECT * FROM flat")
LATEST_INVENTORY_CHANGE = _with(INVENTORY, "SELECT * FROM latest")
CURRENT_STOCK_PER_WAREHOUSE = _with(INVENTORY, """SELECT warehouse_id, CAST(count(*) AS BIGINT) AS live_rows,
  CAST(sum(quantity) AS BIGINT) AS total_quantity FROM replica GROUP BY warehouse_id""")
STOCK_BY_PRODUCT = _with(INVENTORY, """SELECT product_id, CAST(count(*) AS BIGINT) AS warehouses,
  CAST(sum(quantity) AS BIGINT) AS total_quantity FROM replica GROUP BY product_id""")
OUT_OF_STOCK_ITEMS = _with(INVENTORY, "SELECT inventory_id, product_id, warehouse_id, updated_at FROM replica WHERE quantity = 0")
INVENTORY_REPLICA = _with(INVENTORY, "SELECT * FROM replica")
PRODUCT_REPLICA = _with(PRODUCTS, "SELECT * FROM replica")
WAREHOUSE_REPLICA = _with(WAREHOUSES, "SELECT * FROM replica")
CATALOG_BY_CATEGORY = _with(PRODUCTS, """SELECT category, CAST(count(*) AS BIGINT) AS products,
  CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active, min(price) AS min_price, max(price) AS max_price
  FROM replica GROUP BY category""")
APPLY_PRODUCT_DELETES = _with(PRODUCTS, """SELECT DISTINCT d.* FROM product_dump d
  WHERE d.product_id NOT IN (SELECT product_id FROM latest WHERE op = 'd')""")
PRICE_TEXTS = _with(PRODUCTS, "SELECT DISTINCT price_raw AS price_text, price FROM classified WHERE price_raw IS NOT NULL")

ROUTE_EVENTS = "\nUNION ALL\n".join(
    f"""(WITH {classified(e)} SELECT topic, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE error_type IS NULL) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE error_type IS NOT NULL) AS BIGINT) AS invalid FROM classified GROUP BY topic)"""
    for e in (PRODUCTS, WAREHOUSES, INVENTORY))

DEAD_LETTER_COUNTS = "\nUNION ALL\n".join(
    f"""(WITH {classified(e)} SELECT topic, error_type, CAST(count(*) AS BIGINT) AS records,
  CAST(count(DISTINCT ("partition", "offset")) AS BIGINT) AS distinct_records
  FROM classified WHERE error_type IS NOT NULL GROUP BY topic, error_type)"""
    for e in (PRODUCTS, WAREHOUSES, INVENTORY))

PARTITION_OFFSET_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT "offset") AS BIGINT) AS distinct_offsets,
  CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS copies, min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp FROM {t} GROUP BY topic, "partition\""""
    for t in ("product_log", "warehouse_log", "inventory_log"))

DEDUPE_REDELIVERED = 'SELECT DISTINCT "offset", "partition", topic, "key", value, "timestamp" FROM inventory_log'

CONSTRAINT_AUDIT = """
SELECT DISTINCT * FROM (
  SELECT 'product_dump' AS table_name, product_id AS row_id, 'PRIMARY_KEY' AS violation FROM product_dump GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'warehouse_dump', warehouse_id, 'PRIMARY_KEY' FROM warehouse_dump GROUP BY warehouse_id HAVING count(*) > 1
  UNION ALL SELECT 'inventory_dump', inventory_id, 'PRIMARY_KEY' FROM inventory_dump GROUP BY inventory_id HAVING count(*) > 1
  UNION ALL SELECT 'inventory_dump', i.inventory_id, 'UNIQUE_PAIR' FROM inventory_dump i
    JOIN (SELECT product_id, warehouse_id FROM inventory_dump GROUP BY 1, 2 HAVING count(DISTINCT inventory_id) > 1) p
    USING (product_id, warehouse_id)
  UNION ALL SELECT 'inventory_dump', inventory_id, 'NOT_NULL' FROM inventory_dump
    WHERE quantity IS NULL OR updated_at IS NULL OR product_id IS NULL OR warehouse_id IS NULL
  UNION ALL SELECT 'inventory_dump', inventory_id, 'CHECK' FROM inventory_dump WHERE quantity < 0
  UNION ALL SELECT 'product_dump', product_id, 'LENGTH' FROM product_dump WHERE length(name) > 200 OR length(category) > 100
  UNION ALL SELECT 'warehouse_dump', warehouse_id, 'LENGTH' FROM warehouse_dump WHERE length(name) > 150 OR length(location) > 200
)"""

RESOLVE_KEYS = _with(INVENTORY, 'SELECT topic, "partition", "offset", op, inventory_id, product_id, warehouse_id FROM classified')

SPLIT_ACTIONS = _with(INVENTORY, """SELECT CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS action, inventory_id,
  CASE WHEN op <> 'd' THEN product_id END AS product_id, CASE WHEN op <> 'd' THEN warehouse_id END AS warehouse_id,
  CASE WHEN op <> 'd' THEN quantity END AS quantity, CASE WHEN op <> 'd' THEN updated_at END AS updated_at FROM latest""")

DEAD_LETTER_RECORDS = _with(INVENTORY, """SELECT raw_value AS raw_payload, topic AS source_topic, "partition", "offset", "timestamp",
  error_type, 'Record failed validation' AS error_message FROM classified WHERE error_type IS NOT NULL""")

TIMESTAMP_TEXTS = "WITH " + ", ".join(classified(e, pre) for e, pre in ((PRODUCTS, "p_"), (WAREHOUSES, "w_"), (INVENTORY, "i_"))) + """
SELECT ts_text, """ + _ts("ts_text") + """ AS ts FROM (
  SELECT updated_at_raw AS ts_text FROM p_classified UNION SELECT updated_at_raw FROM w_classified
  UNION SELECT updated_at_raw FROM i_classified) WHERE ts_text IS NOT NULL"""

APPLY_PRODUCT_UPSERTS = _with(PRODUCTS, """SELECT * FROM (SELECT DISTINCT * FROM product_dump) d
  WHERE product_id NOT IN (SELECT product_id FROM latest WHERE op <> 'd')
  UNION ALL SELECT product_id, name, category, price, is_active, updated_at FROM latest WHERE op <> 'd'""")

SNAPSHOT_BOOTSTRAP = """SELECT 'r' AS op, *, CAST(NULL AS INTEGER) AS "partition", CAST(-1 AS BIGINT) AS "offset"
  FROM (SELECT DISTINCT * FROM product_dump)"""

REPLICA_CHANGES_SINCE_DUMP = _with(PRODUCTS, """SELECT coalesce(d.product_id, r.product_id) AS product_id,
  CASE WHEN d.product_id IS NULL THEN 'inserted' WHEN r.product_id IS NULL THEN 'deleted'
       WHEN d.name IS DISTINCT FROM r.name OR d.category IS DISTINCT FROM r.category OR d.price IS DISTINCT FROM r.price
         OR d.is_active IS DISTINCT FROM r.is_active OR d.updated_at IS DISTINCT FROM r.updated_at THEN 'updated'
       ELSE 'unchanged' END AS change
  FROM (SELECT DISTINCT * FROM product_dump) d FULL OUTER JOIN replica r ON d.product_id = r.product_id""")

ENRICHED_INVENTORY = _with_all("""SELECT i.inventory_id, i.product_id, i.warehouse_id, i.quantity, i.updated_at,
  p.name AS product_name, p.category, p.price, p.is_active AS product_active,
  w.name AS warehouse_name, w.location, w.is_active AS warehouse_active
  FROM i_replica i LEFT JOIN p_replica p USING (product_id) LEFT JOIN w_replica w USING (warehouse_id)""")

INVENTORY_VALUATION = _with_all("""SELECT i.warehouse_id,
  CAST(coalesce(sum(CAST(i.quantity AS DECIMAL(38,0)) * p.price), 0) AS DECIMAL(38,2)) AS stock_value,
  CAST(count(*) FILTER (WHERE p.price IS NULL) AS BIGINT) AS unpriced_rows
  FROM i_replica i LEFT JOIN p_replica p USING (product_id) GROUP BY i.warehouse_id""")

ORPHAN_ROWS = _with_all("""SELECT inventory_id, product_id, warehouse_id, 'product' AS missing FROM i_replica
  WHERE product_id NOT IN (SELECT product_id FROM p_replica)
  UNION ALL SELECT inventory_id, product_id, warehouse_id, 'warehouse' FROM i_replica
  WHERE warehouse_id NOT IN (SELECT warehouse_id FROM w_replica)""")

INACTIVE_STOCK = _with_all("""SELECT inventory_id, 'inactive_product' AS reason, product_id, warehouse_id, quantity FROM i_replica
  WHERE quantity > 0 AND product_id IN (SELECT product_id FROM p_replica WHERE is_active = false)
  UNION ALL SELECT inventory_id, 'inactive_warehouse', product_id, warehouse_id, quantity FROM i_replica
  WHERE quantity > 0 AND warehouse_id IN (SELECT warehouse_id FROM w_replica WHERE is_active = false)""")

CASCADE_DELETES = _with_all("""SELECT 'd' AS op, inventory_id, product_id, warehouse_id FROM i_replica
  WHERE product_id IN (SELECT product_id FROM p_latest WHERE op = 'd')
     OR warehouse_id IN (SELECT warehouse_id FROM w_latest WHERE op = 'd')""")

ENTITY_SUMMARY = _with_all("""SELECT 'products' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM p_replica) AS live_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM p_classified WHERE error_type IS NOT NULL) AS dead_letters
  UNION ALL SELECT 'warehouses', (SELECT count(*) FROM w_replica), (SELECT count(*) FROM w_classified WHERE error_type IS NOT NULL)
  UNION ALL SELECT 'inventory', (SELECT count(*) FROM i_replica), (SELECT count(*) FROM i_classified WHERE error_type IS NOT NULL)""")

POINT_IN_TIME_INVENTORY = ("WITH " + classified(INVENTORY, where="\"timestamp\" < TIMESTAMPTZ '2026-03-08 00:00:00+00'")
                           + ", " + flat(INVENTORY) + "\nSELECT * FROM replica")

TOP_CHANGED_KEYS = _with(INVENTORY, """SELECT inventory_id, changes, CAST(row_number() OVER (ORDER BY changes DESC, inventory_id) AS INTEGER) AS rank
  FROM (SELECT inventory_id, CAST(count(DISTINCT ("partition", "offset")) AS BIGINT) AS changes FROM flat GROUP BY inventory_id)
  ORDER BY changes DESC, inventory_id LIMIT 20""")

_VERSIONS = """versions AS (
  SELECT inventory_id, CAST(-1 AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition", 'r' AS op, product_id, warehouse_id,
         quantity, updated_at, CAST(NULL AS TIMESTAMPTZ) AS ts, false AS has_before, CAST(NULL AS INTEGER) AS bq,
         CAST(NULL AS TIMESTAMPTZ) AS bu
  FROM (SELECT DISTINCT * FROM inventory_dump)
  UNION ALL
  SELECT DISTINCT inventory_id, "offset", "partition", op, product_id, warehouse_id, quantity, updated_at, "timestamp",
         has_before, b_quantity, """ + _ts("b_updated_at") + """
  FROM classified WHERE error_type IS NULL
), seq AS (
  SELECT *, lag(op) OVER w AS prev_op, lag("offset") OVER w AS prev_offset, lag(quantity) OVER w AS prev_quantity,
         lag(updated_at) OVER w AS prev_updated_at, lag(warehouse_id) OVER w AS prev_warehouse_id,
         lead("offset") OVER w AS next_offset, row_number() OVER w AS pos
  FROM versions WINDOW w AS (PARTITION BY inventory_id ORDER BY "offset", "partition" NULLS FIRST)
)"""

INVENTORY_CHANGE_HISTORY = _with(INVENTORY, "").replace("WITH ", "WITH ", 1)[:-1] + ", " + _VERSIONS + """
SELECT inventory_id, "offset" AS version_offset, op, product_id, warehouse_id, quantity, updated_at, next_offset,
  next_offset IS NULL AND op <> 'd' AS is_current FROM seq"""

LOST_CHANGE_CHECK = _with(INVENTORY, "")[:-1] + ", " + _VERSIONS + """
SELECT inventory_id, "partition", "offset",
  CASE WHEN prev_op IS NOT NULL AND prev_op <> 'd' THEN prev_offset END AS previous_offset,
  CASE WHEN prev_op IS NULL OR prev_op = 'd' THEN 'no_previous'
       WHEN bq IS DISTINCT FROM prev_quantity THEN 'quantity'
       WHEN bu IS DISTINCT FROM prev_updated_at THEN 'updated_at' END AS mismatch
FROM seq WHERE op IN ('u', 'd') AND has_before AND "offset" >= 0
  AND (prev_op IS NULL OR prev_op = 'd' OR bq IS DISTINCT FROM prev_quantity OR bu IS DISTINCT FROM prev_updated_at)"""

QUANTITY_MOVEMENTS = _with(INVENTORY, "")[:-1] + ", " + _VERSIONS + """
SELECT warehouse_id, day, CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS units_in,
  CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS units_out FROM (
  SELECT CASE WHEN op = 'd' THEN prev_warehouse_id ELSE warehouse_id END AS warehouse_id,
         CAST(timezone('UTC', ts) AS DATE) AS day,
         CASE WHEN op = 'd' THEN -(CASE WHEN prev_op IS NOT NULL AND prev_op <> 'd' THEN prev_quantity ELSE 0 END)
              ELSE quantity - (CASE WHEN prev_op IS NOT NULL AND prev_op <> 'd' THEN prev_quantity ELSE 0 END) END AS delta
  FROM seq WHERE "offset" >= 0) GROUP BY warehouse_id, day"""

REVIVED_KEYS = _with(INVENTORY, """, s AS (
  SELECT *, lag(op) OVER w AS prev_op, lead("offset") OVER w AS nxt FROM (SELECT DISTINCT * FROM flat)
  WINDOW w AS (PARTITION BY inventory_id ORDER BY "offset", "partition"))
SELECT inventory_id, CAST(count(*) FILTER (WHERE op = 'd') AS BIGINT) AS deletes,
  CAST(count(*) FILTER (WHERE op <> 'd' AND prev_op = 'd') AS BIGINT) AS revives,
  bool_or(nxt IS NULL AND op <> 'd') AS is_live
FROM s GROUP BY inventory_id HAVING count(*) FILTER (WHERE op <> 'd' AND prev_op = 'd') > 0""")

STALE_OVERWRITES = _with(INVENTORY, """, u AS (
  SELECT DISTINCT inventory_id, "partition", "offset", updated_at FROM flat WHERE op <> 'd' AND updated_at IS NOT NULL
), m AS (
  SELECT *, max(updated_at) OVER (PARTITION BY inventory_id ORDER BY "offset"
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM u)
SELECT m.inventory_id, m."partition", m."offset", m.updated_at, m.prior_max,
  coalesce(l."offset" = m."offset" AND l."partition" = m."partition", false) AS is_latest
FROM m LEFT JOIN latest l ON l.inventory_id = m.inventory_id WHERE m.updated_at < m.prior_max""")

PRICE_CHANGES = _with(PRODUCTS, """, u AS (
  SELECT product_id, price, "offset", "partition", true AS logged FROM (SELECT DISTINCT * FROM flat) WHERE op <> 'd'
  UNION ALL SELECT product_id, price, -1, NULL, false FROM (SELECT DISTINCT * FROM product_dump)
), s AS (
  SELECT *, lag(price) OVER w AS prev_price, lag(1) OVER w AS has_prev FROM u
  WINDOW w AS (PARTITION BY product_id ORDER BY "offset", "partition" NULLS FIRST))
SELECT product_id, CAST(count(*) FILTER (WHERE has_prev IS NOT NULL AND price IS DISTINCT FROM prev_price) AS BIGINT) AS price_changes,
  min(price) AS min_price, max(price) AS max_price FROM s WHERE logged GROUP BY product_id""")

_ALL = ((PRODUCTS, "p_"), (WAREHOUSES, "w_"), (INVENTORY, "i_"))
_ALL_CLASSIFIED = "WITH " + ", ".join(classified(e, pre) for e, pre in _ALL) + ", everything AS (\n" + "\nUNION ALL\n".join(
    f'SELECT topic, "partition", "offset", "timestamp", op, error_type, raw_value FROM {pre}classified' for _, pre in _ALL) + ")\n"

CHANGES_PER_HOUR = _ALL_CLASSIFIED + """SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
  time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end, op, CAST(count(*) AS BIGINT) AS changes
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", op FROM everything WHERE error_type IS NULL)
GROUP BY ALL"""

DEAD_LETTER_RATE_PER_HOUR = _ALL_CLASSIFIED + """SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
  CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE error_type IS NOT NULL) AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE error_type IS NOT NULL) AS DOUBLE) / count(*) AS invalid_share
FROM everything GROUP BY ALL"""

STREAMED_DEAD_LETTERS = _ALL_CLASSIFIED + """SELECT raw_value AS raw_payload, topic AS source_topic, "partition", "offset",
  date_trunc('millisecond', "timestamp") AS "timestamp", error_type, 'Record failed validation' AS error_message
FROM everything WHERE error_type IS NOT NULL"""

DEAD_LETTERS_READ_BACK = _with(INVENTORY, """SELECT raw_value AS raw_payload, topic AS source_topic, "partition", "offset",
  date_trunc('millisecond', "timestamp") AS "timestamp", error_type, 'Record failed validation' AS error_message
  FROM classified WHERE error_type IS NOT NULL""")

STOCK_BY_CATEGORY = _with_all("""SELECT category, CAST(count(*) AS BIGINT) AS live_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM i_replica LEFT JOIN p_replica USING (product_id) GROUP BY category""")
