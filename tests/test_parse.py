"""Safe decimal and timestamp parsing of image text."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from replicant.functions.parse import iso_utc_text, safe_decimal, safe_timestamp

DECIMALS = [
    ("10.005", Decimal("10.01")), ("-10.005", Decimal("-10.01")), ("1e2", Decimal("100.00")),
    (" 7.5 ", Decimal("7.50")), ("12.345", Decimal("12.35")), ("99999999.99", Decimal("99999999.99")),
    ("-3.00", Decimal("-3.00")), ("0", Decimal("0.00")), ("+5", Decimal("5.00")),
    ("99999999.995", None), ("100000000", None), ("NaN", None), ("Infinity", None), ("1,5", None),
    ("", None), ("1_0", None), ("€9.99", None), ("12.5.0", None), ("ABC", None),
    ("1e-999999999", Decimal("0.00")), ("-3.1e-30000000", Decimal("0.00")), ("1e999999999999999999999", None), ("0e999999999", Decimal("0.00")),
]

U = timezone.utc
TIMESTAMPS = [
    ("2026-09-18T20:00:00+02:00", datetime(2026, 9, 18, 18, 0, tzinfo=U)),
    ("2026-03-11T06:27:58.142163417Z", datetime(2026, 3, 11, 6, 27, 58, 142163, tzinfo=U)),
    ("2026-03-01", datetime(2026, 3, 1, tzinfo=U)),
    ("2026-03-05 16:19:27", datetime(2026, 3, 5, 16, 19, 27, tzinfo=U)),
    ("2026-03-01T00:01:35.318194Z", datetime(2026, 3, 1, 0, 1, 35, 318194, tzinfo=U)),
    ("2026-02-30T10:00:00Z", None), ("2026-13-01T00:00:00Z", None), ("1773000000000", None),
    ("now", None), ("", None), ("31/03/2026 10:00", None), ("2026", None), ("18:00:00", None),
    ("not-a-timestamp", None), ("yesterday", None), ("2026-03-01\n", None), ("2026-03-01T00:00:00Z\n", None),
]


def _eval(spark, values, fn, dtype):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_safe_decimal(spark):
    got = _eval(spark, [d[0] for d in DECIMALS], safe_decimal, "decimal(10,2)")
    assert got == [d[1] for d in DECIMALS]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_safe_timestamp_is_utc_whatever_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v,) for v, _ in TIMESTAMPS], "v string")
        got = [r[0] for r in df.select(F_unix(safe_timestamp("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = [None if t is None else int(t.timestamp() * 1_000_000) for _, t in TIMESTAMPS]
    assert got == want


def F_unix(c):
    from pyspark.sql import functions as F
    return F.unix_micros(c)


def test_iso_text_round_trip(spark):
    df = spark.createDataFrame([("2026-03-01T00:01:35.318194Z",)], "v string")
    text = df.select(iso_utc_text(safe_timestamp("v"))).first()[0]
    assert text == "2026-03-01T00:01:35.318194Z"


def test_encoding_ignores_the_session_zone_where_its_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    instants = spark.sql("SELECT timestamp_micros(1772937000000000) AS v UNION ALL SELECT NULL")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert {r[0] for r in instants.select(iso_utc_text("v")).collect()} == {"2026-03-08T02:30:00.000000Z", None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
