"""Reports over book records: the raw profile, repair audits and counts of the cleaned catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import presets
from refinery.functions.buckets import range_bucket
from refinery.functions.text import collapse_key
from refinery.operators.profile import count_by_key, distinct_count_expr, order_by_count, preview_rows
from refinery.operators.records import clean_books, is_shifted, is_suspect_title
from refinery.plans.staging import BOOK_COLUMNS, STAGED_BOOKS_SQL, staged_books_from
from refinery.sources.sinks import write_csv_plain
from refinery.sources.tables import read_table
from refinery.workspace import new_run_dir


def _raw_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "book_records").select(*BOOK_COLUMNS)


def books_raw_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row: raw rows, distinct ISBNs counting NULL, suspect titles and rows the shift repair
    changes. One aggregate over the raw rows (the distinct count shares its scan)."""
    raw = _raw_books(spark, sf_dir)
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        distinct_count_expr("isbn").alias("distinct_isbn"),
        F.count_if(is_suspect_title()).alias("suspect_titles"),
        F.count_if(is_shifted()).alias("shifted_rows"),
    )


def suspect_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw book records whose title carries the broken delimiter, unchanged, for inspection."""
    return _raw_books(spark, sf_dir).where(is_suspect_title())


def shifted_book_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each record the shift repair changes, with its raw title and author beside the repaired
    title, author, year and publisher."""
    raw = _raw_books(spark, sf_dir).where(is_shifted())
    with_raw = raw.withColumns({"raw_title": F.col("title"), "raw_author": F.col("author")})
    return clean_books(with_raw).select(
        "isbn", "raw_title", "raw_author", "title", "author", "year", "publisher"
    )


def preview_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 20 staged books in a fixed order over every column (NULL first)."""
    staged = staged_books_from(spark, sf_dir).drop("ingested_at")
    return preview_rows(staged, 20, [F.col(c).asc_nulls_first() for c in BOOK_COLUMNS])


def recent_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Title, author and year of cleaned books published after 2000, exported as CSV with a
    header; returns the exported rows."""
    rows = staged_books_from(spark, sf_dir).where(F.col("year") > 2000).select("title", "author", "year")
    write_csv_plain(rows, new_run_dir(spark, "recent_books") + "/recent_books_csv")
    return rows


def author_book_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Books per author once shifted records are repaired, most prolific first, exported as CSV.
    This is the catalogue's headline question: without the repair, publication years show up as
    authors."""
    counts = count_by_key(staged_books_from(spark, sf_dir).select("author"), ["author"], "book_count")
    ordered = order_by_count(counts, ["author"], "book_count")
    write_csv_plain(ordered, new_run_dir(spark, "author_book_counts") + "/author_book_counts_csv")
    return ordered


def publisher_book_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and distinct ISBNs per publisher after the shift repair; NULL is one group.
    Distinct ISBNs are counted in two aggregation steps keyed first by (publisher, isbn), so a
    publisher holding a large share of the catalogue never lands on one task as raw rows."""
    staged = staged_books_from(spark, sf_dir).select("publisher", "isbn")
    per_isbn = staged.groupBy("publisher", "isbn").agg(F.count(F.lit(1)).alias("n"))
    return per_isbn.groupBy("publisher").agg(
        F.sum("n").cast("bigint").alias("book_count"),
        F.count("isbn").cast("bigint").alias("distinct_isbn"),
    )


def books_per_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged books per publication decade, with one overflow bucket and a NULL bucket."""
    staged = staged_books_from(spark, sf_dir)
    bucketed = staged.select(range_bucket("year", presets.BOOKS_DECADES).alias("year_bucket"))
    return count_by_key(bucketed, ["year_bucket"], "book_count")


def author_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Authors written in several spellings that differ only in case or spacing."""
    staged = staged_books_from(spark, sf_dir).select("author").where(F.col("author").isNotNull())
    per_spelling = staged.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_spelling.withColumn("author_key", collapse_key("author"))
    return (
        keyed.groupBy("author_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("book_rows"))
        .where(F.col("spellings") >= 2)
    )


def publisher_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publishers written in several spellings that differ only in case, spacing or an `&amp;`
    entity, after the shift repair: the publisher counterpart of author_spelling_variants."""
    staged = staged_books_from(spark, sf_dir).select("publisher").where(F.col("publisher").isNotNull())
    per_spelling = staged.groupBy("publisher").agg(F.count(F.lit(1)).alias("n"))
    key = collapse_key(F.replace(F.col("publisher"), F.lit("&amp;"), F.lit("&")))
    return (
        per_spelling.withColumn("publisher_key", key)
        .groupBy("publisher_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("book_rows"))
        .where(F.col("spellings") >= 2)
    )


def duplicate_isbn_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ISBNs with more than one book record: how many records, distinct titles and exact copies.
    Whole rows are grouped first, so repeated rows collapse before the per-ISBN step."""
    raw = _raw_books(spark, sf_dir).where(F.col("isbn").isNotNull())
    per_row = raw.groupBy(*BOOK_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_title = per_row.groupBy("isbn", "title").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions")
    )
    return (
        per_title.groupBy("isbn")
        .agg(
            F.sum("n").cast("bigint").alias("record_count"),
            F.count("title").cast("bigint").alias("distinct_titles"),
            F.sum("versions").cast("bigint").alias("distinct_rows"),
        )
        .where(F.col("record_count") >= 2)
        .select(
            "isbn",
            "record_count",
            "distinct_titles",
            (F.col("record_count") - F.col("distinct_rows")).alias("exact_copies"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the raw tables, used by tests to check the plans above.

_SHIFTED_SQL = "(coalesce(regexp_full_match(author, '[0-9]{4}'), false) AND (title IS NULL OR contains(title, '\";')))"

BOOKS_RAW_PROFILE_SQL = f"""
SELECT count(*) AS row_count,
       count(DISTINCT isbn) + max(CASE WHEN isbn IS NULL THEN 1 ELSE 0 END) AS distinct_isbn,
       count(*) FILTER (WHERE contains(title, '";')) AS suspect_titles,
       count(*) FILTER (WHERE {_SHIFTED_SQL}) AS shifted_rows
FROM book_records
"""

SUSPECT_TITLES_SQL = """
SELECT isbn, title, author, year, publisher, image_url_small, image_url_medium, image_url_large
FROM book_records WHERE contains(title, '";')
"""

SHIFTED_BOOK_REPAIRS_SQL = f"""
WITH staged AS ({STAGED_BOOKS_SQL.replace("FROM book_records", f"FROM book_records WHERE {_SHIFTED_SQL}")
                  .replace("SELECT *, ", "SELECT *, title AS raw_title, author AS raw_author, ")
                  .replace("SELECT isbn,\n           CASE", "SELECT isbn, raw_title, raw_author,\n           CASE")
                  .replace("SELECT isbn,\n       trim", "SELECT isbn, raw_title, raw_author,\n       trim")})
SELECT isbn, raw_title, raw_author, title, author, year, publisher FROM staged
"""

PREVIEW_BOOKS_SQL = f"""
SELECT * FROM ({STAGED_BOOKS_SQL})
ORDER BY isbn COLLATE "C" NULLS FIRST, title COLLATE "C" NULLS FIRST, author COLLATE "C" NULLS FIRST,
         year NULLS FIRST, publisher COLLATE "C" NULLS FIRST, image_url_small COLLATE "C" NULLS FIRST,
         image_url_medium COLLATE "C" NULLS FIRST, image_url_large COLLATE "C" NULLS FIRST
LIMIT 20
"""

RECENT_BOOKS_SQL = f"SELECT title, author, year FROM ({STAGED_BOOKS_SQL}) WHERE year > 2000"

AUTHOR_BOOK_COUNTS_SQL = f"""
SELECT author, count(*) AS book_count FROM ({STAGED_BOOKS_SQL})
GROUP BY author ORDER BY book_count DESC, author COLLATE "C" NULLS LAST
"""

PUBLISHER_BOOK_COUNTS_SQL = f"""
SELECT publisher, count(*) AS book_count, count(DISTINCT isbn) AS distinct_isbn
FROM ({STAGED_BOOKS_SQL}) GROUP BY publisher
"""

BOOKS_PER_DECADE_SQL = f"""
SELECT CASE WHEN year IS NULL THEN NULL
            WHEN year >= 1800 AND year < 2030 THEN 1800 + 10 * floor((year - 1800) / 10)
            ELSE 1790 END::BIGINT AS year_bucket,
       count(*) AS book_count
FROM ({STAGED_BOOKS_SQL}) GROUP BY 1
"""

AUTHOR_SPELLING_VARIANTS_SQL = f"""
SELECT lower(trim(regexp_replace(author, '[ \\t\\n\\v\\f\\r]+', ' ', 'g'), ' ')) AS author_key,
       count(DISTINCT author) AS spellings, count(*) AS book_rows
FROM ({STAGED_BOOKS_SQL}) WHERE author IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT author) >= 2
"""

DUPLICATE_ISBN_BOOKS_SQL = """
WITH d AS (
    SELECT isbn, count(*) AS record_count, count(DISTINCT title) AS distinct_titles
    FROM book_records WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) >= 2
), r AS (
    SELECT isbn, count(*) AS distinct_rows FROM (
        SELECT DISTINCT isbn, title, author, year, publisher, image_url_small, image_url_medium, image_url_large
        FROM book_records WHERE isbn IS NOT NULL) GROUP BY isbn
)
SELECT d.isbn, record_count, distinct_titles, record_count - distinct_rows AS exact_copies
FROM d JOIN r USING (isbn)
"""

PUBLISHER_SPELLING_VARIANTS_SQL = f"""
SELECT lower(trim(regexp_replace(replace(publisher, '&amp;', '&'), '[ \\t\\n\\v\\f\\r]+', ' ', 'g'), ' ')) AS publisher_key,
       count(DISTINCT publisher) AS spellings, count(*) AS book_rows
FROM ({STAGED_BOOKS_SQL}) WHERE publisher IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT publisher) >= 2
"""
