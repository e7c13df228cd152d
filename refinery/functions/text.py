"""Column functions that repair and normalise text. Each returns a built-in Spark expression, so a
chain of them compiles into one projection inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery import presets

# Space, tab, line feed, vertical tab, form feed and carriage return: the white space runs that
# collapse to one space. Spelled out so the rule does not depend on a regex flavour.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_literals(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal find-and-replace pairs in order; each pair replaces every occurrence and feeds
    the next. NULL stays NULL."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def fix_mojibake(c: Column | str, rules: Iterable[tuple[str, str]] = presets.ENCODING_FIXES) -> Column:
    """Undo mis-decoded accents with an ordered list of literal replacements, applied once."""
    return replace_literals(c, rules)


def strip_chars(c: Column | str, chars: str = presets.TITLE_DELETED_CHARS) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn each run of white space into one space, then remove outer spaces."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def clean_title(
    c: Column | str,
    rules: Iterable[tuple[str, str]] = presets.ENCODING_FIXES,
    deleted: str = presets.TITLE_DELETED_CHARS,
    replacements: Iterable[tuple[str, str]] = presets.TITLE_REPLACEMENTS,
) -> Column:
    """The full title clean-up: accent fixes, quote and backslash removal, entity and slash
    replacement, then white space collapse."""
    fixed = fix_mojibake(c, rules)
    return collapse_whitespace(replace_literals(strip_chars(fixed, deleted), replacements))


def normalize_token(c: Column | str, deleted: str = presets.KEY_DELETED_CHARS) -> Column:
    """Match key for free text: delete commas, double quotes and backslashes, lower-case, trim."""
    return F.trim(F.lower(F.translate(_col(c), deleted, "")))


def display_label(
    token: Column | str,
    noise: Iterable[str] = presets.NOISE_TOKENS,
    upper: Iterable[str] = presets.UPPERCASE_TOKENS,
    unknown: str = presets.UNKNOWN_LABEL,
) -> Column:
    """Label for a normalised token: noise or NULL gives the unknown label, known short forms are
    upper-cased, and anything else is capitalised word by word."""
    t = _col(token)
    return (
        F.when(t.isNull() | t.isin(list(noise)), F.lit(unknown))
        .when(t.isin(list(upper)), F.upper(t))
        .otherwise(F.initcap(t))
    )


def collapse_key(c: Column | str) -> Column:
    """Case- and spacing-insensitive key: white space runs to one space, trimmed, lower-cased."""
    return F.lower(collapse_whitespace(c))
