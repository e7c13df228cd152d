"""Staging: turn raw book, reader and rating records into the staged tables.

Each stage is a chain of narrow projections (plus one broadcast lookup join for readers), so the
data path has no shuffle. The raw profile is observed while the staged table is written; only the
distinct-ISBN count needs a second pass.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import presets
from refinery.functions.numbers import flag_out_of_range, parse_truncated_int
from refinery.operators.locations import build_country_lookup, locate_readers
from refinery.operators.profile import distinct_count_expr, null_profile, observe_profile
from refinery.operators.records import clean_books, is_shifted, is_suspect_title, stamp_ingested_at
from refinery.sources.sinks import read_latest_parquet, write_parquet, write_parquet_single_file
from refinery.sources.tables import read_table
from refinery.workspace import new_run_dir

log = logging.getLogger(__name__)

BOOK_COLUMNS = [f.name for f in presets.BOOKS_SCHEMA.fields]
READER_COLUMNS = ["user_id", "location", "age", "age_anomaly", "country", "city", "region"]
RATING_COLUMNS = [f.name for f in presets.RATINGS_SCHEMA.fields]


@dataclass
class StageResult:
    """Where a staged table was written and what its profile found."""

    table: str
    path: str
    rows: int
    profile: dict = field(default_factory=dict)


# ---------------------------------------------------------------------------------------------
# Frames: lazy transforms from raw rows to staged rows.


def staged_books(raw: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Staged books: shifted records repaired, titles cleaned, years parsed, load time stamped."""
    return stamp_ingested_at(clean_books(raw.select(*BOOK_COLUMNS)), load_time)


def staged_readers(raw: DataFrame, lookup: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Staged readers: ages parsed and flagged, locations split into city, region and country."""
    aged = raw.select("user_id", "location", "age").withColumn("age", parse_truncated_int("age"))
    aged = aged.withColumn(
        "age_anomaly", flag_out_of_range("age", presets.AGE_ANOMALY_LOW, presets.AGE_ANOMALY_HIGH)
    )
    located = locate_readers(aged, lookup)
    return stamp_ingested_at(located.select(*READER_COLUMNS), load_time)


def staged_ratings(raw: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Staged ratings: the raw rows unchanged, with a load stamp."""
    return stamp_ingested_at(raw.select(*RATING_COLUMNS), load_time)


def staged_books_from(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged book rows computed from book_records without writing them: the input of the
    book reports."""
    return staged_books(read_table(spark, sf_dir, "book_records"))


def staged_readers_from(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged reader rows computed from reader_records and country_aliases without writing
    them: the input of the reader reports."""
    lookup = build_country_lookup(read_table(spark, sf_dir, "country_aliases"))
    return staged_readers(read_table(spark, sf_dir, "reader_records"), lookup)


# ---------------------------------------------------------------------------------------------
# Jobs: profile, transform and overwrite the staged folder.


def run_stage_books(raw: DataFrame, out_path: str, load_time: Column | None = None) -> StageResult:
    """Profile raw books (rows, NULLs per column, suspect titles, shifted rows, distinct ISBNs
    counting NULL), then write the staged books. Two passes: the write and the distinct count."""
    raw = raw.select(*BOOK_COLUMNS)
    observed, obs = observe_profile(
        raw,
        "raw_books",
        {
            "suspect_titles": F.count_if(is_suspect_title()),
            "shifted_rows": F.count_if(is_shifted()),
        },
    )
    distinct_isbn = raw.agg(distinct_count_expr("isbn").alias("d")).first()["d"]
    version = write_parquet(staged_books(observed, load_time), out_path)
    profile = {**obs.get, "distinct_isbn": distinct_isbn}
    log.info("staged books at %s: %s", out_path, profile)
    return StageResult("books", version, int(profile.get("row_count", 0)), profile)


def run_stage_readers(
    raw: DataFrame, aliases: DataFrame, out_path: str, load_time: Column | None = None, single_file: bool = False
) -> StageResult:
    """Build the country lookup (failing on conflicting aliases), stage readers, and profile the
    NULL counts of the staged rows while they are written."""
    lookup = build_country_lookup(aliases)
    observed, obs = observe_profile(staged_readers(raw, lookup, load_time), "staged_readers")
    version = (write_parquet_single_file if single_file else write_parquet)(observed, out_path)
    profile = obs.get
    log.info("staged readers at %s: %s", out_path, profile)
    return StageResult("readers", version, int(profile.get("row_count", 0)), profile)


def run_stage_ratings(raw: DataFrame, out_path: str, load_time: Column | None = None) -> StageResult:
    """Stage ratings unchanged with a load stamp, profiling row and NULL counts during the write."""
    observed, obs = observe_profile(raw.select(*RATING_COLUMNS), "raw_ratings")
    version = write_parquet(staged_ratings(observed, load_time), out_path)
    profile = obs.get
    log.info("staged ratings at %s: %s", out_path, profile)
    return StageResult("ratings", version, int(profile.get("row_count", 0)), profile)


# ---------------------------------------------------------------------------------------------
# Queries over a folder of raw tables.


def stage_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage book_records into a fresh staged folder and return the staged table."""
    out = new_run_dir(spark, "stage_books") + "/books"
    run_stage_books(read_table(spark, sf_dir, "book_records"), out)
    return read_latest_parquet(spark, out)


def stage_readers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage reader_records with the alias lookup into a fresh staged folder and return it."""
    out = new_run_dir(spark, "stage_readers") + "/readers"
    run_stage_readers(read_table(spark, sf_dir, "reader_records"), read_table(spark, sf_dir, "country_aliases"), out)
    return read_latest_parquet(spark, out)


def stage_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage rating_records into a fresh staged folder and return the staged table."""
    out = new_run_dir(spark, "stage_ratings") + "/ratings"
    run_stage_ratings(read_table(spark, sf_dir, "rating_records"), out)
    return read_latest_parquet(spark, out)


def readers_single_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage readers as exactly one Parquet data file, as a hand-off to single-file consumers."""
    out = new_run_dir(spark, "readers_single_file") + "/readers"
    run_stage_readers(
        read_table(spark, sf_dir, "reader_records"),
        read_table(spark, sf_dir, "country_aliases"),
        out,
        single_file=True,
    )
    return read_latest_parquet(spark, out)


def null_profile_of_raw_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL counts of every column of the three raw tables, one scan per table."""
    frames = [
        null_profile(read_table(spark, sf_dir, "book_records").select(*BOOK_COLUMNS), "book_records"),
        null_profile(read_table(spark, sf_dir, "reader_records").select("user_id", "location", "age"), "reader_records"),
        null_profile(read_table(spark, sf_dir, "rating_records").select(*RATING_COLUMNS), "rating_records"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def country_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The country lookup dimension built from country_aliases."""
    return build_country_lookup(read_table(spark, sf_dir, "country_aliases"))


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the staged rows, used by tests to check the Spark plans. Each is a
# query over the raw tables registered as views under their names.

_TITLE_FIXES_SQL = "t"
for _old, _new in presets.ENCODING_FIXES:
    _TITLE_FIXES_SQL = f"replace({_TITLE_FIXES_SQL}, '{_old}', '{_new}')"

# Title clean-up: accent fixes, quote and backslash deletion, entity and slash replacement,
# white space collapse and outer-space trim.
CLEAN_TITLE_SQL = (
    "trim(regexp_replace(replace(replace(replace(replace("
    + _TITLE_FIXES_SQL
    + ", '\\', ''), '\"', ''), '&amp;', '&'), '/', ', '), '[ \\t\\n\\v\\f\\r]+', ' ', 'g'), ' ')"
)

STAGED_BOOKS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(regexp_full_match(author, '[0-9]{{4}}'), false)
              AND (title IS NULL OR contains(title, '";')) AS shifted
    FROM book_records
), repaired AS (
    SELECT isbn,
           CASE WHEN shifted THEN split_part(title, '";', 1) ELSE title END AS t,
           CASE WHEN shifted THEN split_part(title, '";', 2) ELSE author END AS author,
           CASE WHEN shifted THEN author ELSE year END AS y,
           CASE WHEN shifted THEN year ELSE publisher END AS publisher,
           image_url_small, image_url_medium,
           CASE WHEN shifted THEN image_url_medium ELSE image_url_large END AS image_url_large
    FROM marked
)
SELECT isbn,
       {CLEAN_TITLE_SQL} AS title,
       author,
       CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
       publisher, image_url_small, image_url_medium, image_url_large
FROM repaired
"""
