"""Audits of book records: what a refresh changed, and covers that need a new export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.isbn import normalize_isbn
from refinery.operators.differences import compare_groups
from refinery.operators.records import is_shifted, repair_shifted_rows
from refinery.plans.exports import read_book_exports
from refinery.plans.ratings import NORMAL_ISBN_SQL
from refinery.plans.staging import BOOK_COLUMNS, staged_books, staged_books_from
from refinery.sources.tables import read_table

#: What a cover link can be, from worst to best.
COVER_STATUSES = ("missing", "foreign", "displaced", "ok")
COVER_SIZES = ("small", "medium", "large")


def refresh_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Books that a full refresh from book_records adds, removes or changes against the load from the export
    files, and in which columns. Load times do not count."""
    previous = staged_books(read_book_exports(spark, sf_dir)).drop("ingested_at")
    return compare_groups(previous, staged_books_from(spark, sf_dir).drop("ingested_at"), "isbn")


def _cover_rank(size: str) -> Column:
    """Place in COVER_STATUSES of a row's link of one size."""
    link = F.col(f"image_url_{size}")
    named = normalize_isbn(F.substring_index(F.substring_index(link, "/", -1), ".", 1))
    displaced = F.col("shifted") if size != "large" else F.lit(False)
    return F.when(link.isNull() | (link == ""), 0).when(named != F.col("book"), 1).when(displaced, 2).otherwise(3)


def cover_link_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each book's cover links are there, its own and of the right size; the best of its records counts.

    The small and medium links of a record that slid one field left hold the next size up."""
    raw = read_table(spark, sf_dir, "book_records").select(*BOOK_COLUMNS, is_shifted().alias("shifted"), normalize_isbn("isbn").alias("book"))
    rows = repair_shifted_rows(raw.where(F.col("book").isNotNull()))
    best = rows.groupBy("book").agg(*(F.max(_cover_rank(size)).alias(size) for size in COVER_SIZES))
    names = F.array(*map(F.lit, COVER_STATUSES))
    return best.select(
        F.col("book").alias("isbn"),
        *(F.get(names, F.col(size)).alias(size) for size in COVER_SIZES),
        (F.least(*COVER_SIZES) < len(COVER_STATUSES) - 1).alias("needs_reexport"),
    )


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the raw tables, used by tests to check the plans above.


def _cover_rank_sql(size: str) -> str:
    link = "CASE WHEN shifted THEN image_url_medium ELSE image_url_large END" if size == "large" else f"image_url_{size}"
    return f"""max(CASE WHEN coalesce({link}, '') = '' THEN 0
        WHEN replace(translate(split_part(list_last(string_split({link}, '/')), '.', 1), ' -''"', ''), 'x', 'X') <> n THEN 1
        WHEN shifted AND '{size}' <> 'large' THEN 2 ELSE 3 END) AS {size}"""


COVER_LINK_AUDIT_SQL = f"""
WITH r AS (
    SELECT *, {NORMAL_ISBN_SQL} AS n,
           coalesce(regexp_full_match(author, '[0-9]{{4}}'), false) AND (title IS NULL OR contains(title, '";')) AS shifted
    FROM book_records WHERE isbn IS NOT NULL
), best AS (SELECT n AS isbn, {", ".join(map(_cover_rank_sql, COVER_SIZES))} FROM r GROUP BY n)
SELECT isbn, {", ".join(f"{list(COVER_STATUSES)}[{size} + 1] AS {size}" for size in COVER_SIZES)}, least(small, medium, large) < 3 AS needs_reexport
FROM best
"""
