"""Strict and lenient number parsing for text columns, all NULL-safe and never failing a query,
whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else (\z: no trailing line break either).
INTEGER_TEXT = "^[+-]?[0-9]+\\z"
# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
# White space ignored around a number.
NUMBER_PADDING = " \t\n\r\x0b\f"

_INT_LIMIT = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional sign followed by digits."""
    return _col(c).rlike(INTEGER_TEXT)


def parse_int(c: Column | str) -> Column:
    """32-bit integer from text that is an optional sign and digits within range; else NULL.
    `1999.0`, `n.d.`, empty text and padded text all give NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """64-bit counterpart of parse_int."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def parse_truncated_int(c: Column | str) -> Column:
    """Read text as a 32-bit float (outer white space ignored) and truncate toward zero, so `34.9`
    is 34. Non-numbers, NaN, infinities and values outside the int range give NULL."""
    text = F.trim(_col(c), F.lit(NUMBER_PADDING))
    f = text.try_cast("float")
    ok = text.rlike(DECIMAL_TEXT) & f.isNotNull() & ~F.isnan(f) & (F.abs(f) < F.lit(_INT_LIMIT))
    return F.when(ok, f.try_cast("int"))


def in_range(c: Column | str, low: int, high: int) -> Column:
    """NULL-safe inclusive range test: NULL gives false."""
    c = _col(c)
    return F.coalesce(c.between(low, high), F.lit(False))


def flag_out_of_range(c: Column | str, low: int, high: int) -> Column:
    """1 when a value is below low or above high, else 0; NULL gives 0."""
    c = _col(c)
    return F.when((c < low) | (c > high), F.lit(1)).otherwise(F.lit(0)).cast("int")
