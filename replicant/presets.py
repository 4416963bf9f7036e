"""The three replicated tables: products, warehouses and inventory.

Rule order matters: the first rule that fires gives a record its single
error type.  The generic rules (malformed payload, invalid operation, missing
own key) come first for every entity; the entity rules below follow them and
apply to upserts only.
"""

from __future__ import annotations

from replicant.entity import Entity, Field, ForeignKey, Rule

# Error types written into dead letters.
MALFORMED_PAYLOAD = "MALFORMED_PAYLOAD"
INVALID_OPERATION = "INVALID_OPERATION"
INVALID_PRICE = "INVALID_PRICE"
INVALID_UPDATED_AT = "INVALID_UPDATED_AT"
MISSING_QUANTITY = "MISSING_QUANTITY"
NEGATIVE_QUANTITY = "NEGATIVE_QUANTITY"
CONSTRAINT_VIOLATION = "CONSTRAINT_VIOLATION"


def missing_key_error(column: str) -> str:
    """Error type for a NULL key column, e.g. MISSING_PRODUCT_ID."""
    return f"MISSING_{column.upper()}"


def _missing(column: str) -> Rule:
    return Rule(missing_key_error(column), lambda c: c(column).isNull())


def _unparseable(column: str, error_type: str) -> Rule:
    return Rule(error_type, lambda c: c(f"{column}_raw").isNotNull() & c(column).isNull())


PRODUCTS = Entity(
    name="products",
    table="products",
    topic="erp.public.products",
    dead_letter_topic="erp.products.dlq",
    key="product_id",
    fields=(
        Field("product_id", "bigint", "bigint", fallback=True),
        Field("name", "string", "string", max_length=200),
        Field("category", "string", "string", max_length=100),
        Field("price", "string", "decimal(10,2)", parse="decimal"),
        Field("is_active", "boolean", "boolean"),
        Field("updated_at", "string", "timestamp", parse="timestamp"),
    ),
    rules=(
        _unparseable("price", INVALID_PRICE),
        _unparseable("updated_at", INVALID_UPDATED_AT),
    ),
)

WAREHOUSES = Entity(
    name="warehouses",
    table="warehouses",
    topic="erp.public.warehouses",
    dead_letter_topic="erp.warehouses.dlq",
    key="warehouse_id",
    fields=(
        Field("warehouse_id", "bigint", "bigint", fallback=True),
        Field("name", "string", "string", max_length=150),
        Field("location", "string", "string", max_length=200),
        Field("is_active", "boolean", "boolean"),
        Field("updated_at", "string", "timestamp", parse="timestamp"),
    ),
    rules=(_unparseable("updated_at", INVALID_UPDATED_AT),),
)

INVENTORY = Entity(
    name="inventory",
    table="inventory",
    topic="erp.public.inventory",
    dead_letter_topic="erp.inventory.dlq",
    key="inventory_id",
    fields=(
        Field("inventory_id", "bigint", "bigint", fallback=True),
        Field("product_id", "bigint", "bigint", fallback=True, not_null=True),
        Field("warehouse_id", "bigint", "bigint", fallback=True, not_null=True),
        Field("quantity", "int", "int", not_null=True),
        Field("updated_at", "string", "timestamp", parse="timestamp", not_null=True),
    ),
    rules=(
        _missing("product_id"),
        _missing("warehouse_id"),
        Rule(MISSING_QUANTITY, lambda c: c("quantity").isNull()),
        Rule(NEGATIVE_QUANTITY, lambda c: c("quantity") < 0),
        _unparseable("updated_at", INVALID_UPDATED_AT),
    ),
    foreign_keys=(
        ForeignKey("product_id", "products", "product_id"),
        ForeignKey("warehouse_id", "warehouses", "warehouse_id"),
    ),
    unique=(("product_id", "warehouse_id"),),
    checks=(("quantity", "NEGATIVE_QUANTITY"),),
)

ENTITIES = {e.name: e for e in (PRODUCTS, WAREHOUSES, INVENTORY)}

# Ops that write a whole row; "d" removes the key.
UPSERT_OPS = ("r", "c", "u")
VALID_OPS = ("r", "c", "u", "d")
