"""Dead letters: one JSON text per rejected record, keeping its payload.

A dead letter has seven members: ``raw_payload`` (the record's value text,
byte for byte), ``source_topic``, ``partition``, ``offset``, ``timestamp``,
``error_type`` and the constant ``error_message``.  NULL members are left out
of the JSON, and the default JSON timestamp format keeps milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR_MESSAGE = "Record failed validation"

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("raw_payload", T.StringType()),
        T.StructField("source_topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

MEMBERS = [f.name for f in DEAD_LETTER_SCHEMA.fields]


def dead_letters(invalid_records: DataFrame) -> DataFrame:
    """Rejected classified records as typed dead-letter columns."""
    return invalid_records.select(
        F.col("raw_value").alias("raw_payload"),
        F.col("topic").alias("source_topic"),
        "partition", "offset", "timestamp", "error_type",
        F.lit(ERROR_MESSAGE).alias("error_message"),
    )


def encode(letters: DataFrame) -> DataFrame:
    """Typed dead letters to a single ``value`` column of JSON text, with no message key."""
    return letters.select(F.to_json(F.struct(*MEMBERS)).alias("value"))


def decode(records: DataFrame) -> DataFrame:
    """Dead-letter records (a ``value`` column) back to typed columns; omitted members read as NULL."""
    parsed = F.from_json(F.col("value").cast("string"), DEAD_LETTER_SCHEMA)
    return records.select(F.inline(F.array(parsed)))
