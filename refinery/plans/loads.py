"""Loads that run apart from staging: from fixed addresses, and only where the new data pass a check.

Staging adds a folder for every run. A catalog name per staged table is its fixed address: each finished run
points it to its own files, so a load needs to know neither folders nor runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import presets
from refinery.operators.layout import attach_files, publish_table, with_range_bucket
from refinery.operators.profile import null_counts
from refinery.plans import publishing
from refinery.plans.exports import read_book_exports, read_rating_exports, read_reader_exports
from refinery.plans.staging import StageResult, run_stage_books, run_stage_ratings, run_stage_readers
from refinery.sources.tables import read_parquet_glob, read_table
from refinery.workspace import new_run_dir

log = logging.getLogger(__name__)

#: The address of each staged table.
STAGED = {"books": "staged_books", "readers": "staged_readers", "ratings": "staged_ratings"}
#: How each table is laid out when columns come from the files: range partitions and the columns to cluster by.
LAYOUTS = {"books": (presets.BOOKS_YEARS, ["author"]), "readers": (presets.READER_AGE_BANDS, ["country"]), "ratings": (None, [])}

#: A new load may lack this share of the earlier rows, and a column's share of NULL may rise by this much.
ROWS_LOST = 0.1
NULLS_GAINED = 0.01

LOADED_SCHEMA = "table_name string, column_name string, position int, column_type string, table_rows bigint, filled bigint"
CHECK_SCHEMA = "table_name string, column_name string, value_before double, value_after double, passed boolean, published boolean"


def _stages(raw: Mapping[str, DataFrame], aliases: DataFrame, staging: str) -> dict[str, Callable[[], StageResult]]:
    """The staging job of each table, ready to run."""
    return {
        "books": lambda: run_stage_books(raw["books"], f"{staging}/books"),
        "readers": lambda: run_stage_readers(raw["readers"], aliases, f"{staging}/readers"),
        "ratings": lambda: run_stage_ratings(raw["ratings"], f"{staging}/ratings"),
    }


def _records(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, sf_dir, f"{name.removesuffix('s')}_records") for name in STAGED}


def stage_at_addresses(
    spark: SparkSession, raw: Mapping[str, DataFrame], aliases: DataFrame, staging: str, addresses: Mapping[str, str] = STAGED
) -> None:
    """Stage raw books, readers and ratings, and point each table's address to its files once they are complete.

    A run that fails or stops leaves the address where it was."""
    for name, stage in _stages(raw, aliases, staging).items():
        attach_files(spark, stage().path, addresses[name])


def load_addresses(spark: SparkSession, warehouse: str, addresses: Mapping[str, str] = STAGED) -> None:
    """Replace the warehouse tables `books`, `readers` and `ratings` with what their addresses hold now.

    Columns are those of the files. Loading again without new staging gives the same rows."""
    for name, address in addresses.items():
        layout, clustered = LAYOUTS[name]
        rows = spark.table(address)
        if layout:
            rows = with_range_bucket(rows, layout, "int")
        publish_table(spark, rows, name, warehouse, [layout.bucket_column] if layout else [], clustered)


def _null_counts(table: DataFrame) -> tuple[int, dict[str, int]]:
    """Rows of a table and the NULLs of each column, from one pass."""
    counts = table.agg(F.count(F.lit(1)), *null_counts(table)).first()
    return counts[0], dict(zip(table.columns, counts[1:]))


def load_staged_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the export files and then the record tables, load the latest from the fixed addresses, and list the
    columns of the loaded tables with their types and how many rows fill them."""
    run = new_run_dir(spark, "load_staged_files")
    aliases = read_table(spark, sf_dir, "country_aliases")
    readers = {"books": read_book_exports, "readers": read_reader_exports, "ratings": read_rating_exports}
    stage_at_addresses(spark, {name: read(spark, sf_dir) for name, read in readers.items()}, aliases, f"{run}/staging")
    stage_at_addresses(spark, _records(spark, sf_dir), aliases, f"{run}/staging")
    load_addresses(spark, f"{run}/warehouse")
    found = []
    for name, (layout, _) in LAYOUTS.items():
        table = spark.table(name)
        if layout:
            table = table.drop(layout.bucket_column)
        rows, nulls = _null_counts(table)
        for position, field in enumerate(table.schema, start=1):
            found.append((name, field.name, position, field.dataType.simpleString(), rows, rows - nulls[field.name]))
    return spark.createDataFrame(found, LOADED_SCHEMA)


def compare_loads(before: DataFrame, after: DataFrame) -> list[tuple[str | None, float, float, bool]]:
    """Checks of a new load against the earlier one: (column, value before, value after, passed).

    The first, without a column, compares the numbers of rows, and fails if more than `ROWS_LOST` of them went
    missing. The others compare each column's share of NULL, which is 0 for a table without rows, and fail if
    it rose by more than `NULLS_GAINED`. The load stamp is not checked."""
    columns = [name for name in after.columns if name != "ingested_at"]
    (old_rows, old), (new_rows, new) = _null_counts(before.select(*columns)), _null_counts(after.select(*columns))
    checks = [(None, float(old_rows), float(new_rows), old_rows - new_rows <= ROWS_LOST * old_rows)]
    for name in columns:
        old_share, new_share = old[name] / max(old_rows, 1), new[name] / max(new_rows, 1)
        checks.append((name, old_share, new_share, new_share - old_share <= NULLS_GAINED))
    return checks


def refresh_if_sound(spark: SparkSession, raw: Mapping[str, DataFrame], aliases: DataFrame, run: str) -> DataFrame:
    """Stage new books, readers and ratings, and publish each table only if it passes every check against the
    published one. Any other table keeps its rows.

    Returns one row per check. A table that can't be staged, compared or published is logged, keeps its rows and
    does not hold back the others; if no checks could be made, it has one failed row without values."""
    publish = {
        "books": (publishing.publish_books_table, publishing.BOOKS_TABLE),
        "readers": (publishing.publish_readers_table, publishing.READERS_TABLE),
        "ratings": (publishing.publish_ratings_table, publishing.RATINGS_TABLE),
    }
    report = []
    for name, stage in _stages(raw, aliases, f"{run}/staging").items():
        load, table = publish[name]
        checks, published = [(None, None, None, False)], False
        try:
            path = stage().path
            checks = compare_loads(spark.table(table), read_parquet_glob(spark, path))
            if all(passed for *_, passed in checks):
                load(spark, path, f"{run}/warehouse")
                published = True
        except Exception as exc:
            log.error("refresh of %s failed: %s", name, exc)
        report += [(name, *check, published) for check in checks]
    return spark.createDataFrame(report, CHECK_SCHEMA)


def gated_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the export files, then refresh each table from the record tables only where these pass the checks."""
    run = new_run_dir(spark, "gated_refresh")
    aliases = read_table(spark, sf_dir, "country_aliases")
    publishing.refresh_from_exports(spark, sf_dir, aliases, f"{run}/before")
    return refresh_if_sound(spark, _records(spark, sf_dir), aliases, f"{run}/after")
