"""Dead letters keep the original payload byte for byte through encode and decode."""

from pyspark.sql import functions as F

from replicant.operators import deadletters
from replicant.operators.validate import classify, invalid
from replicant.presets import INVENTORY
from replicant.sources.envelope import decode_envelope

from helpers import envelope, inventory_row, log_frame, record


def test_round_trip_keeps_payload_and_omits_nulls(spark):
    # Payloads invented for the test: odd white space, non-Latin text and a NULL value.
    odd_text = '  {"op":"x","after":{"inventory_id":1,"note":"Žaba \\u00e9 日本"}}\t'
    rows = [record("erp.public.inventory", 1, odd_text), record("erp.public.inventory", 2, None),
            record("erp.public.inventory", 3, envelope("u", None, inventory_row(quantity=-5)))]
    c = classify(decode_envelope(log_frame(spark, rows), INVENTORY), INVENTORY)
    letters = deadletters.dead_letters(invalid(c))
    encoded = deadletters.encode(letters)
    texts = [r.value for r in encoded.collect()]
    assert all('"error_message":"Record failed validation"' in t for t in texts)
    assert sum('"raw_payload"' not in t for t in texts) == 1
    back = {r.offset: r for r in deadletters.decode(encoded).collect()}
    assert back[1].raw_payload == odd_text
    assert back[2].raw_payload is None and back[2].error_type == "MALFORMED_PAYLOAD"
    assert back[3].error_type == "NEGATIVE_QUANTITY"
    assert back[3].source_topic == "erp.public.inventory"


def test_encoding_cuts_timestamps_to_milliseconds(spark):
    df = spark.createDataFrame([("p", "t", 0, 1, "E")], "raw_payload string, source_topic string, partition int, offset bigint, error_type string")
    df = df.withColumn("timestamp", F.lit("2026-03-01 00:00:00.123456").cast("timestamp")).withColumn(
        "error_message", F.lit("m"))
    back = deadletters.decode(deadletters.encode(df.select(*deadletters.MEMBERS))).first()
    assert back.timestamp.microsecond == 123000
