"""Raw export files: reading them into typed records, auditing their shape, and the standalone
books export job.

The exports table holds one row per file. Each job lands the files of one dataset into a fresh
folder (in parallel, and joined unless records must keep their export_id) and lets Spark's CSV reader
parse them with a declared schema: no inference pass, quoted line breaks and doubled quotes handled by
the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from refinery import presets
from refinery.functions.numbers import INTEGER_TEXT
from refinery.operators.records import clean_books, rename_columns
from refinery.sources.csv import (
    EXPORT_PARTITION,
    land_all_exports,
    land_exports,
    land_joined_exports,
    read_csv_by_header,
    read_csv_typed,
    read_landed_exports,
)
from refinery.sources.sinks import write_csv_quoted
from refinery.sources.tables import read_table
from refinery.workspace import new_run_dir

# Dataset name in the exports table, its positional schema and its header width.
DATASETS = {
    "books": presets.BOOKS_SCHEMA,
    "users": presets.READERS_SCHEMA,
    "ratings": presets.RATINGS_SCHEMA,
}

# Header fields that must hold an integer, per dataset (position, 0-based).
NUMERIC_FIELDS = {"books": (), "users": (0,), "ratings": (0, 2)}

# Column that receives the raw text of a record whose field count differs from the header's.
_RAW_RECORD = "_raw_record"
# A quoted field, removed before counting separators. A doubled quote splits it into two matches that
# touch, which removes the same text without a step back for every character of a long field.
_QUOTED_FIELD = '"[^"]*"'


def read_exports(spark: SparkSession, sf_dir: str, dataset: str, with_export_id: bool = False) -> DataFrame:
    """Land every export file of a dataset and read its records with the dataset's positional
    schema."""
    exports, folder = read_table(spark, sf_dir, "csv_exports"), new_run_dir(spark, f"land_{dataset}")
    if with_export_id:
        return read_landed_exports(spark, land_exports(exports, dataset, folder), DATASETS[dataset], with_export_id)
    return read_csv_typed(spark, land_joined_exports(exports, dataset, folder), DATASETS[dataset])


def read_book_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Book export records as eight text fields."""
    return read_exports(spark, sf_dir, "books")


def read_reader_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reader export records: user id as a long (NULL when it does not parse), location and age as
    text."""
    return read_exports(spark, sf_dir, "users")


def read_rating_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating export records: user id as a long, ISBN as text, rating as an int; fields that do not
    parse are NULL while the record is kept."""
    return read_exports(spark, sf_dir, "ratings")


def audit_landed_exports(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Per landed file of one dataset: records, short records, long records and records with a
    non-empty numeric field that is not an integer.

    Fields are read as text with the header's width. The reader flags a record whose field count
    differs and keeps its raw text; only for those records are the separators outside quotes
    counted, to tell short from long."""
    width = len(DATASETS[dataset].fields)
    schema = StructType(
        [StructField(f"f{i}", StringType()) for i in range(width)]
        + [StructField(_RAW_RECORD, StringType()), StructField(EXPORT_PARTITION, LongType())]
    )
    rows = read_csv_typed(spark, folder, schema, columnNameOfCorruptRecord=_RAW_RECORD)
    unquoted = F.regexp_replace(F.col(_RAW_RECORD), _QUOTED_FIELD, "")
    fields = F.size(F.split(unquoted, ",", -1))
    bad = F.lit(False)
    for pos in NUMERIC_FIELDS[dataset]:
        field = F.col(f"f{pos}")
        bad = bad | F.coalesce(~field.rlike(INTEGER_TEXT), F.lit(False))
    flagged = F.col(_RAW_RECORD).isNotNull()
    return rows.groupBy(EXPORT_PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        # A short record always lacks its last field, so that test also keeps a parsed field in the
        # scan (the reader refuses to produce the raw-record column on its own).
        F.count_if(flagged & F.col(f"f{width - 1}").isNull() & (fields < width)).alias("short_records"),
        F.count_if(flagged & (fields > width)).alias("long_records"),
        F.count_if(bad).alias("bad_numbers"),
    )


def export_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per export file: its dataset and record counts by shape. Files with no records
    report zeros."""
    exports = read_table(spark, sf_dir, "csv_exports")
    landed = land_all_exports(exports, new_run_dir(spark, "export_file_audit"))
    audits = None
    for dataset in DATASETS:
        audit = audit_landed_exports(spark, f"{landed}/dataset={dataset}", dataset)
        audits = audit if audits is None else audits.unionByName(audit)
    files = exports.select(F.col("export_id").cast("bigint").alias(EXPORT_PARTITION), "dataset")
    counts = ["records", "short_records", "long_records", "bad_numbers"]
    joined = files.join(audits, EXPORT_PARTITION, "left")
    return joined.select(
        EXPORT_PARTITION, "dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def export_books_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The standalone books job: read book exports by their header names (all text, so ISBNs keep
    their leading zeros), rename to snake case, repair and clean as staging does, and export quoted
    CSV without a load stamp. Returns the exported file read back."""
    exports = read_table(spark, sf_dir, "csv_exports")
    run = new_run_dir(spark, "export_books_csv")
    folder = land_joined_exports(exports, "books", f"{run}/landed")
    raw = rename_columns(read_csv_by_header(spark, folder)).select(*[f.name for f in presets.BOOKS_SCHEMA.fields])
    cleaned = clean_books(raw)
    out = write_csv_quoted(cleaned, f"{run}/books_csv")
    schema = StructType(
        [StructField("year", IntegerType()) if f.name == "year" else f for f in presets.BOOKS_SCHEMA.fields]
    )
    return read_csv_typed(spark, out, schema)
