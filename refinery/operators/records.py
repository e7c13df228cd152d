"""Book record repair and staging transforms. All are narrow (one projection, no shuffle), so the
whole cleaning path pipelines inside the scan's stage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery import presets
from refinery.functions.numbers import parse_int
from refinery.functions.text import clean_title

# Exactly four ASCII digits: what the author field holds when a record slid one field left.
FOUR_DIGITS = "^[0-9]{4}\\z"


def is_suspect_title(title: Column | str = "title", sep: str = presets.SHIFT_DELIMITER) -> Column:
    """The title contains the broken delimiter. NULL for a NULL title, which filters and count_if
    treat as not suspect; kept bare so that filters on it reach the Parquet scan."""
    t = F.col(title) if isinstance(title, str) else title
    return t.contains(sep)


def is_shifted(title: str = "title", author: str = "author", sep: str = presets.SHIFT_DELIMITER) -> Column:
    """A record slid one field left: the author is exactly four digits and the title is NULL or
    carries the broken delimiter. A four-digit author with a normal title is left alone."""
    t, a = F.col(title), F.col(author)
    return F.coalesce(a.rlike(FOUR_DIGITS), F.lit(False)) & (t.isNull() | t.contains(sep))


def shift_repairs(title: str = "title", sep: str = presets.SHIFT_DELIMITER) -> dict[str, Column]:
    """Where each repaired field comes from: the title splits at the delimiter into title and
    author, and the year, publisher and large link move back from their neighbours."""
    parts = F.split(F.col(title), sep, 3)
    return {
        "title": F.get(parts, 0),
        "author": F.get(parts, 1),
        "year": F.col("author"),
        "publisher": F.col("year"),
        "image_url_large": F.col("image_url_medium"),
    }


def repair_shifted_rows(
    df: DataFrame, condition: Column | None = None, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore records that slid one field left. Every new value is computed from the original
    row in one simultaneous projection; rows that are not shifted pass through unchanged."""
    cond = is_shifted() if condition is None else condition
    mapping = shift_repairs() if repairs is None else repairs
    return df.withColumns({target: F.when(cond, src).otherwise(F.col(target)) for target, src in mapping.items()})


def clean_books(df: DataFrame) -> DataFrame:
    """Repair shifted records, clean titles and parse years. Author, publisher and links keep their
    text. One row out per row in."""
    repaired = repair_shifted_rows(df)
    return repaired.withColumns({"title": clean_title("title"), "year": parse_int("year")})


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = presets.BOOK_HEADER_RENAMES) -> DataFrame:
    """Rename columns by a mapping; names not in the frame are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def stamp_ingested_at(df: DataFrame, when: Column | None = None, name: str = "ingested_at") -> DataFrame:
    """Append the load time: one value for every row of the write."""
    return df.withColumn(name, F.current_timestamp() if when is None else when.cast("timestamp"))
