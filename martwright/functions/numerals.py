"""Strict parsing of numeric strings.

Spark's casts also accept padding, ``NaN``, ``Infinity`` and suffixes such as ``1d``, which would let malformed
values through. Every parser here validates the format first and returns null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,9)"

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]++)?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_bigint(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null on overflow."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    value = _cast_if_matches(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN, "double")
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a number without an exponent, rounding half up to nine decimal places; null on overflow."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, EXACT_DECIMAL)


def scrub_decimal(text: Column, noise: str = "[^0-9.]") -> Column:
    """Parse a formatted number such as ``±1,234`` or ``49.2%``. The default ``noise`` also strips minus signs."""
    return parse_decimal(F.regexp_replace(text, noise, ""))


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity, and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")
