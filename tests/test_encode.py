"""Encoding replica rows as change records and decoding them gives the rows back."""

from pyspark.sql import functions as F

from replicant.operators.changes import flatten
from replicant.operators.encode import encode_changes, snapshot_events
from replicant.operators.validate import classify, valid
from replicant.plans import tables
from replicant.presets import PRODUCTS
from replicant.sources.envelope import decode_envelope
from replicant.sources.logs import LOG_SCHEMA

from helpers import same_rows


def test_encode_then_decode_is_identity(spark, odd):
    dump = tables.dump(spark, odd, PRODUCTS).dropDuplicates(["product_id"])
    records = encode_changes(dump, PRODUCTS)
    as_log = records.select(
        F.lit(0).cast("bigint").alias("offset"), F.lit(0).alias("partition"), "topic",
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"))
    decoded = flatten(valid(classify(decode_envelope(as_log.select(*LOG_SCHEMA.fieldNames()), PRODUCTS), PRODUCTS)), PRODUCTS)
    cols = PRODUCTS.field_names
    assert same_rows(decoded.select(*cols), dump.select(*cols))
    assert set(decoded.select("op").distinct().toPandas()["op"]) == {"r"}


def test_values_are_schema_less_and_keep_nulls(spark, odd):
    dump = tables.dump(spark, odd, PRODUCTS).dropDuplicates(["product_id"])
    v = encode_changes(dump, PRODUCTS).first()
    assert '"before":null' in v.value and '"schema"' not in v.value
    assert v.key.startswith('{"product_id":')


def test_snapshot_events_are_one_per_key_at_offset_minus_one(spark, odd):
    ev = snapshot_events(tables.dump(spark, odd, PRODUCTS), PRODUCTS)
    assert ev.count() == ev.select("product_id").distinct().count()
    assert ev.filter((F.col("offset") != -1) | F.col("partition").isNotNull() | (F.col("op") != "r")).count() == 0
