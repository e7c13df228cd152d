"""Parquet table access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder that holds one `<name>.parquet` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet_glob(spark: SparkSession, *uris: str) -> DataFrame:
    """Read every Parquet file matching the given URIs or globs (for example `staging/books/*.parquet`)
    as one table."""
    return spark.read.parquet(*uris)
