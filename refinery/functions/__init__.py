"""Column-level building blocks: each function takes and returns Spark `Column` expressions."""

from refinery.functions.buckets import buckets_for_range, range_bucket
from refinery.functions.numbers import (
    flag_out_of_range,
    in_range,
    is_integer_text,
    parse_int,
    parse_long,
    parse_truncated_int,
)
from refinery.functions.ratings import is_explicit, is_valid_change
from refinery.functions.text import (
    clean_title,
    collapse_key,
    collapse_whitespace,
    display_label,
    fix_mojibake,
    normalize_token,
    replace_literals,
    strip_chars,
)

__all__ = [
    "buckets_for_range",
    "clean_title",
    "collapse_key",
    "collapse_whitespace",
    "display_label",
    "fix_mojibake",
    "flag_out_of_range",
    "in_range",
    "is_explicit",
    "is_integer_text",
    "is_valid_change",
    "normalize_token",
    "parse_int",
    "parse_long",
    "parse_truncated_int",
    "range_bucket",
    "replace_literals",
    "strip_chars",
]
