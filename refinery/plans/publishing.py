"""Publishing: load staged tables into the catalogue's warehouse tables, read them back by range,
and the end-to-end refresh that stages and publishes all three tables from the export files."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from refinery import presets
from refinery.operators.layout import (
    NULL_PARTITION,
    conform_schema,
    overwrite_table,
    partition_folders,
    publish_table,
    read_range,
    with_range_bucket,
)
from refinery.operators.records import clean_books, stamp_ingested_at
from refinery.plans.exports import DATASETS, read_exports
from refinery.plans.staging import run_stage_books, run_stage_ratings, run_stage_readers
from refinery.sources.csv import land_joined_exports, read_csv_typed
from refinery.sources.sinks import write_parquet
from refinery.sources.tables import read_parquet_glob, read_table
from refinery.workspace import new_run_dir

log = logging.getLogger(__name__)

BOOKS_TABLE = "books_stg"
READERS_TABLE = "users_stg"
RATINGS_TABLE = "ratings_stg"
BOOKS_YEARLY_TABLE = "books_data"
BOOKS_WITHOUT_ISBN_TABLE = "books_without_isbn"


def publish_books_table(
    spark: SparkSession, staged_path: str, root: str, observation: Observation | None = None, table: str = BOOKS_TABLE
) -> str:
    """Publish staged books: declared schema, decade partitions 1800 to 2030, clustered by author."""
    staged = read_parquet_glob(spark, staged_path)
    rows = with_range_bucket(conform_schema(staged, presets.BOOKS_TABLE_SCHEMA), presets.BOOKS_DECADES)
    return publish_table(spark, rows, table, root, ["year_bucket"], ["author"], observation)


def publish_readers_table(
    spark: SparkSession, staged_path: str, root: str, observation: Observation | None = None, table: str = READERS_TABLE
) -> str:
    """Publish staged readers: declared schema, age-band partitions 0 to 100, clustered by country."""
    staged = read_parquet_glob(spark, staged_path)
    rows = with_range_bucket(conform_schema(staged, presets.READERS_TABLE_SCHEMA), presets.READER_AGE_BANDS)
    return publish_table(spark, rows, table, root, ["age_bucket"], ["country"], observation)


def publish_ratings_table(
    spark: SparkSession, staged_path: str, root: str, observation: Observation | None = None, table: str = RATINGS_TABLE
) -> str:
    """Publish staged ratings unpartitioned with the declared schema and long ratings."""
    staged = read_parquet_glob(spark, staged_path)
    rows = conform_schema(staged, presets.RATINGS_TABLE_SCHEMA)
    return publish_table(spark, rows, table, root, [], [], observation)


def publish_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage book_records, then publish them as the warehouse books table and read it back."""
    run = new_run_dir(spark, "publish_books")
    staged = run_stage_books(read_table(spark, sf_dir, "book_records"), f"{run}/staging/books")
    publish_books_table(spark, staged.path, f"{run}/warehouse")
    return spark.table(BOOKS_TABLE)


def publish_readers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage reader_records, then publish them as the warehouse readers table and read it back."""
    run = new_run_dir(spark, "publish_readers")
    staged = run_stage_readers(
        read_table(spark, sf_dir, "reader_records"), read_table(spark, sf_dir, "country_aliases"), f"{run}/staging/readers"
    )
    publish_readers_table(spark, staged.path, f"{run}/warehouse")
    return spark.table(READERS_TABLE)


def publish_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage rating_records, then publish them as the warehouse ratings table and read it back."""
    run = new_run_dir(spark, "publish_ratings")
    staged = run_stage_ratings(read_table(spark, sf_dir, "rating_records"), f"{run}/staging/ratings")
    publish_ratings_table(spark, staged.path, f"{run}/warehouse")
    return spark.table(RATINGS_TABLE)


def publish_books_yearly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one-year layout: staged books with the schema of the staged files (year stays int),
    one partition per year from 1800 to 2030 plus overflow, clustered by author."""
    run = new_run_dir(spark, "publish_books_yearly")
    staged = run_stage_books(read_table(spark, sf_dir, "book_records"), f"{run}/staging/books")
    rows = with_range_bucket(read_parquet_glob(spark, f"{staged.path}/*.parquet"), presets.BOOKS_YEARS, "int")
    publish_table(spark, rows, BOOKS_YEARLY_TABLE, f"{run}/warehouse", ["year_bucket"], ["author"])
    return spark.table(BOOKS_YEARLY_TABLE)


def books_in_year_range(spark: SparkSession, sf_dir: str, low: int = 1990, high: int = 1999) -> DataFrame:
    """Published books with low <= year <= high, reading only the partitions that can match."""
    publish_books(spark, sf_dir)
    return read_range(spark, BOOKS_TABLE, presets.BOOKS_DECADES, low, high)


def readers_in_age_range(spark: SparkSession, sf_dir: str, low: int = 18, high: int = 29) -> DataFrame:
    """Published readers with low <= age <= high, reading only the partitions that can match."""
    publish_readers(spark, sf_dir)
    return read_range(spark, READERS_TABLE, presets.READER_AGE_BANDS, low, high)


def merge_books_into_table(spark: SparkSession, exported: DataFrame, root: str, table: str = BOOKS_TABLE) -> None:
    """Merge book export records (with the export_id of their file) into the published books table.

    For each ISBN, exactly as typed, the rows that the newest file mentioning it holds replace all rows of the
    table; new ISBNs are added and all other rows stay. Records without an ISBN match nothing and go to a side
    table. Merging the same files again, or one by one in order, gives the same rows.

    Only partitions that lose or gain rows are written anew, to a fresh folder. The table is pointed to them and
    to the untouched ones in one last step, so a merge that stops halfway leaves it as it was."""
    staged = stamp_ingested_at(clean_books(exported))
    overwrite_table(spark, staged.where("isbn IS NULL"), BOOKS_WITHOUT_ISBN_TABLE, root)
    newest = staged.where("isbn IS NOT NULL").groupBy("isbn").agg(F.max("export_id").alias("export_id"))
    chosen = conform_schema(staged.join(newest, ["isbn", "export_id"], "left_semi"), presets.BOOKS_TABLE_SCHEMA)
    path = write_parquet(with_range_bucket(chosen, presets.BOOKS_DECADES), f"{root}/incoming")
    incoming, current = read_parquet_glob(spark, path), spark.table(table)

    bucket, isbns = presets.BOOKS_DECADES.bucket_column, incoming.select("isbn").distinct()
    leaving = current.join(isbns, "isbn", "left_semi").select(bucket)
    touched = [row[0] for row in leaving.unionByName(incoming.select(bucket)).distinct().collect()]
    rewritten = F.col(bucket).isin([value for value in touched if value is not None])
    if None in touched:
        rewritten = rewritten | F.col(bucket).isNull()
    merged = current.where(rewritten).join(isbns, "isbn", "left_anti").select(*current.columns).unionByName(incoming)
    names = {f"{bucket}={NULL_PARTITION if value is None else value}" for value in touched}
    kept = {name: folder for name, folder in partition_folders(spark, table).items() if name not in names}
    publish_table(spark, merged, table, root, [bucket], ["author"], kept_partitions=kept)


def merge_book_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish book_records, then merge the book export files into the published table and read it back."""
    publish_books(spark, sf_dir)
    exported = read_exports(spark, sf_dir, "books", with_export_id=True)
    merge_books_into_table(spark, exported, new_run_dir(spark, "merge_book_exports"))
    return spark.table(BOOKS_TABLE)


REFRESH_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows_staged", LongType()),
        StructField("rows_published", LongType()),
    ]
)


def refresh_tables(
    spark: SparkSession,
    sources: dict[str, Callable[[], DataFrame]],
    aliases: DataFrame,
    staging: str,
    warehouse: str,
    database: str | None = None,
) -> DataFrame:
    """Stage and publish `books`, `readers` and `ratings`, each from the raw records its source reads.

    Each table is isolated: a failure, be it a missing file, is logged and reported, the other tables
    still run, and the failed table keeps its earlier published version. Staged folders and published
    tables of earlier runs are replaced, whichever process made them. Tables go into the named database
    (made if missing), else the session's current one. Row counts are observed during the writes."""
    prefix = ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        prefix = f"{database}."
    plans = {
        "books": (run_stage_books, publish_books_table, BOOKS_TABLE),
        "readers": (lambda raw, out: run_stage_readers(raw, aliases, out), publish_readers_table, READERS_TABLE),
        "ratings": (run_stage_ratings, publish_ratings_table, RATINGS_TABLE),
    }
    report = []
    for name, (stage, publish, table) in plans.items():
        staged_rows = None
        try:
            staged = stage(sources[name](), f"{staging}/{name}")
            staged_rows = staged.rows
            counted = Observation(f"publish_{name}")
            publish(spark, staged.path, warehouse, counted, prefix + table)
            report.append((name, "ok", staged_rows, int(counted.get["row_count"])))
        except Exception as exc:
            log.error("refresh of %s failed: %s", name, exc)
            report.append((name, "failed", staged_rows, None))
    return spark.createDataFrame(report, REFRESH_SCHEMA)


def refresh_from_csv(
    spark: SparkSession,
    books: str,
    readers: str,
    ratings: str,
    aliases: DataFrame,
    staging: str,
    warehouse: str,
    database: str | None = None,
) -> DataFrame:
    """Refresh the catalogue from one CSV path per table, each a file or a folder of files."""
    sources = {
        "books": lambda: read_csv_typed(spark, books, presets.BOOKS_SCHEMA),
        "readers": lambda: read_csv_typed(spark, readers, presets.READERS_SCHEMA),
        "ratings": lambda: read_csv_typed(spark, ratings, presets.RATINGS_SCHEMA),
    }
    return refresh_tables(spark, sources, aliases, staging, warehouse, database)


def refresh_from_exports(spark: SparkSession, exports_dir: str, aliases: DataFrame, run: str) -> DataFrame:
    """Refresh the catalogue from the table of export files, landing each dataset's files first."""

    def landed(dataset: str) -> Callable[[], DataFrame]:
        def read() -> DataFrame:
            folder = land_joined_exports(read_table(spark, exports_dir, "csv_exports"), dataset, f"{run}/landed/{dataset}")
            return read_csv_typed(spark, folder, DATASETS[dataset])

        return read

    sources = {"books": landed("books"), "readers": landed("users"), "ratings": landed("ratings")}
    return refresh_tables(spark, sources, aliases, f"{run}/staging", f"{run}/warehouse")


def refresh_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entry point: stage and publish all three tables from the export files and report status and
    row counts per table."""
    run = new_run_dir(spark, "refresh_catalogue")
    return refresh_from_exports(spark, sf_dir, read_table(spark, sf_dir, "country_aliases"), run)
