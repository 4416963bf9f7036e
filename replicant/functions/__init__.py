"""Scalar column functions built from Spark built-ins (no Python UDFs)."""

from replicant.functions.parse import safe_decimal, safe_timestamp, iso_utc_text, decimal_text

__all__ = ["safe_decimal", "safe_timestamp", "iso_utc_text", "decimal_text"]
