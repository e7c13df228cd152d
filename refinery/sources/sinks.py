"""Writers for staged and exported tables.

Each write replaces what readers see in an output folder by adding a version to it, whichever process
wrote the earlier ones (see workspace.new_version), and returns the folder of the new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery import presets
from refinery.workspace import latest_version, new_run_dir, new_version


def write_parquet(df: DataFrame, folder: str) -> str:
    """Make the rows of df the content of a folder, as Parquet."""
    version = new_version(folder)
    df.write.parquet(version)
    return version


def write_parquet_single_file(df: DataFrame, folder: str) -> str:
    """The same with exactly one data file. The upstream work stays parallel: many tasks write the rows, and
    one task then copies them from these files, which are much smaller than shuffled rows."""
    spark = df.sparkSession
    parts = spark.read.parquet(write_parquet(df, new_run_dir(spark, "single-file-parts")))
    return write_parquet(parts.coalesce(1), folder)


def read_latest_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that the last complete write put into a folder."""
    return spark.read.parquet(latest_version(spark, folder))


def write_csv_quoted(df: DataFrame, folder: str) -> str:
    """Make the rows of df the content of a folder, as CSV: a header line, every field quoted, inner
    quotes doubled, and values written exactly (no trimming)."""
    version = new_version(folder)
    df.write.options(**presets.CSV_WRITE_QUOTED_OPTIONS).csv(version)
    return version


def write_csv_plain(df: DataFrame, folder: str) -> str:
    """Make the rows of df the content of a folder, as CSV: a header line and quotes only where a value
    needs them, doubled inside, so that the export dialect reads it back."""
    version = new_version(folder)
    df.write.options(
        header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(version)
    return version
