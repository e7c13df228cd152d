"""CSV export files: landing export text as files, and reading them in the export dialect.

The exports table holds one row per raw file (its whole text). Landing writes each row out as its
own file, in parallel, so that Spark's CSV reader parses quoted line breaks, doubled quotes and the
per-file header exactly as it would for files delivered by the export site. Where it doesn't matter
which file a record came from, exports are joined into few files first: opening a small file takes
longer than reading it.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from refinery import presets

EXPORT_PARTITION = "export_id"

# Characters that joined exports hold at most, unless a single one is longer.
JOINED_LENGTH = 16_000_000
# The reader takes the first line break of a file as the one that the file uses.
_LINE_BREAK = re.compile("(\r\n?|\n)")
# Text that ends outside quotes: quoted fields, other fields (quotes after their first character are data), separators.
_CLOSED = re.compile(r'(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\Z)|[^",\r\n][^,\r\n]*+|[,\r\n])*+')


def _spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's parallelism when the input arrives in fewer partitions (for
    example one small Parquet file), so that files are written by many tasks at once. Input that
    is already split finely is written where it is read, with no shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, EXPORT_PARTITION)
    return df


def _write_files(folder: str, keys: list[str]) -> Callable[[Iterable[Row]], None]:
    """Writes each row's content as a file below a mounted folder, in one folder per key."""

    def write(rows: Iterable[Row]) -> None:
        for row in rows:
            place = os.path.join(folder, *(f"{key}={quote(str(row[key]), safe='')}" for key in keys))
            os.makedirs(place, exist_ok=True)
            # A file gets its name once it is complete, so a task that is stopped or run twice leaves no half file.
            unfinished = os.path.join(place, f".{uuid.uuid4().hex}")
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.write(row["content"] + "\n")
            os.replace(unfinished, os.path.join(place, "export.csv"))

    return write


def _land(rows: DataFrame, keys: list[str], folder: str) -> str:
    """Write each row's content as its own file, in the task that holds the row.

    On a mounted folder tasks write the files themselves: Hadoop's local file system starts a process for each new
    file to set its permissions, which takes far longer than writing it. Other file systems get them from Spark."""
    spark, rows = rows.sparkSession, _spread(rows)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    if target.getScheme() == "file":
        os.makedirs(target.getPath())
        rows.foreachPartition(_write_files(target.getPath(), keys))
    else:
        rows.write.partitionBy(*keys).text(folder)
    return folder


def land_all_exports(exports: DataFrame, folder: str) -> str:
    """Write every export, of every dataset, as its own file under
    `folder/dataset=<name>/export_id=<id>/` in one parallel write, and return the folder."""
    rows = exports.select("dataset", F.col("export_id").cast("bigint").alias(EXPORT_PARTITION), "content")
    return _land(rows, ["dataset", EXPORT_PARTITION], folder)


def land_exports(exports: DataFrame, dataset: str, folder: str) -> str:
    """Write the content of every export of one dataset as its own file under
    `folder/export_id=<id>/`, and return the folder. Each file is written by the task that holds
    its row; nothing passes through the driver."""
    rows = exports.where(F.col("dataset") == dataset).select(
        F.col("export_id").cast("bigint").alias(EXPORT_PARTITION), "content"
    )
    return _land(rows, [EXPORT_PARTITION], folder)


def _joiner(length: int = JOINED_LENGTH) -> Callable[[Iterable[Row]], Iterator[tuple[str]]]:
    """Joins texts of export files with the same header and line breaks, which then stand once.

    A text stays alone if others would change how it is read, or it them: if quotes don't close, or line breaks differ."""

    def join(contents: Iterable[Row]) -> Iterator[tuple[str]]:
        joined, held = defaultdict(list), 0
        for (content,) in contents:
            header, line_break, records = [*_LINE_BREAK.split(content, maxsplit=1), "\n", ""][:3]
            mixed = _LINE_BREAK.search(records.replace(line_break, ""))
            if mixed or not (header and _CLOSED.fullmatch(header) and _CLOSED.fullmatch(records)):
                yield (content,)
                continue
            joined[header + line_break].append(records if records.endswith(line_break) or not records else records + line_break)
            held += len(records)
            if held >= length:
                yield from (("".join([start, *parts]),) for start, parts in joined.items())
                joined, held = defaultdict(list), 0
        yield from (("".join([start, *parts]),) for start, parts in joined.items())

    return join


def land_joined_exports(exports: DataFrame, dataset: str, folder: str) -> str:
    """Write the records of every export of one dataset to few files in a folder, and return the folder.

    The files read like those of land_exports, but don't tell which export a record came from."""
    rows = _spread(exports.where(F.col("dataset") == dataset).select(EXPORT_PARTITION, "content")).select("content")
    joined = exports.sparkSession.createDataFrame(rows.rdd.mapPartitions(_joiner()), "content string")
    joined.write.option("maxRecordsPerFile", 1).text(folder)
    return folder


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Lists many folders per task while a read is set up. By default Spark starts a task for each folder, which
    takes longer than listing the one file in it."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_csv_typed(
    spark: SparkSession, path: str | list[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV in the export dialect with a declared schema bound by position. Header names are
    ignored, a bad value becomes NULL in its own field only, short records are padded with NULL and
    long ones cut. No inference pass."""
    opts = {**presets.CSV_READ_OPTIONS, "enforceSchema": "true", **options}
    with _few_listing_tasks(spark):
        return spark.read.schema(schema).options(**opts).csv(path)


def read_csv_by_header(
    spark: SparkSession, path: str | list[str], infer_types: bool = False, **options: str
) -> DataFrame:
    """Read CSV in the export dialect, naming columns from the header line. By default every value
    stays text, so that ISBNs keep their leading zeros and nothing is coerced to a number;
    infer_types=True asks Spark to infer column types instead, at the cost of an extra pass. A file
    whose header names other columns, or the same in another order, fails the read."""
    opts = {**presets.CSV_READ_OPTIONS, "inferSchema": "true" if infer_types else "false", "enforceSchema": "false", **options}
    with _few_listing_tasks(spark):
        return spark.read.options(**opts).csv(path)


def read_landed_exports(
    spark: SparkSession, folder: str, schema: StructType, with_export_id: bool = False
) -> DataFrame:
    """Read landed export files of one dataset with a positional schema; optionally keep the
    export_id each record came from (taken from its file's folder)."""
    full = StructType(list(schema.fields) + [StructField(EXPORT_PARTITION, LongType())])
    df = read_csv_typed(spark, folder, full)
    return df if with_export_id else df.drop(EXPORT_PARTITION)
