"""Safe parsers for the text values carried in change images.

Both parsers return NULL instead of failing, so one bad value never stops a
batch; the validators turn "text present but NULL after parsing" into an
error type.  They are plain Catalyst expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation, optional sign, surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# yyyy-MM-dd, optionally T or one space and HH:mm:ss[.fraction], optionally Z
# or a +hh:mm / -hh:mm offset.
TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


# The same form with time and zone both present: cast as is, no rewriting.
ZONED_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


DAY_MICROS = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_decimal(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text to DECIMAL(precision, scale), rounding halves away from zero.

    Junk (empty, NaN, infinity, commas, underscores, currency signs, two
    points) and values whose rounded magnitude does not fit give NULL.
    """
    t, kind = _col(text), f"decimal({precision},{scale})"
    # An exponent far beyond the text's own digits decides the value by itself;
    # casting such a text would fail or take very long.
    written = F.nullif(F.regexp_extract(t, r"[eE]([+-]?[0-9]+)", 1), F.lit(""))
    huge = F.when(written.startswith("-"), F.lit(-(1 << 60))).otherwise(F.lit(1 << 60))
    exponent = F.when(written.isNotNull(), F.coalesce(written.try_cast("bigint"), huge)).otherwise(F.lit(0))
    zero = F.lit(0).cast(kind)
    return F.when(t.rlike(DECIMAL_TEXT),
                  F.when(exponent < -(F.length(t) + scale + 1), zero)
                  .when(exponent > F.length(t) + precision, F.when(~t.rlike(r"^[^eE]*[1-9]"), zero))
                  .otherwise(t.try_cast(kind)))


def safe_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; junk gives NULL.

    Text without a zone is read as UTC whatever the session time zone, a
    bare date is midnight UTC, and fraction digits past six are cut.  The
    pattern gate rejects forms a lenient cast would accept (a bare year, a
    bare time of day, epoch numbers, words); impossible dates fail the cast.
    """
    t = _col(text)
    date = F.regexp_extract(t, TIMESTAMP_TEXT, 1)
    clock = F.nullif(F.regexp_extract(t, TIMESTAMP_TEXT, 2), F.lit(""))
    fraction = F.regexp_extract(t, TIMESTAMP_TEXT, 3)
    zone = F.nullif(F.regexp_extract(t, TIMESTAMP_TEXT, 4), F.lit(""))
    normal = F.concat(date, F.lit("T"), F.coalesce(clock, F.lit("00:00:00")), fraction, F.coalesce(zone, F.lit("Z")))
    return (F.when(t.rlike(ZONED_TIMESTAMP_TEXT), t.try_cast("timestamp"))
            .when(t.rlike(TIMESTAMP_TEXT), normal.try_cast("timestamp")))


def iso_utc_text(ts: Column | str) -> Column:
    """Timestamp to ISO-8601 UTC text with six fraction digits and Z."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(DAY_MICROS))
    parts = [F.floor(of_day / 3_600_000_000), F.floor(of_day / 60_000_000) % 60, F.floor(of_day / 1_000_000) % 60, of_day % 1_000_000]
    return F.when(micros.isNotNull(), F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(ts).cast("string"), *parts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))


def decimal_text(d: Column | str) -> Column:
    """Decimal to plain text with its scale kept (12.50 stays "12.50")."""
    return _col(d).cast("string")
