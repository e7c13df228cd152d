"""Merging book exports into the published table, against the same merge in plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from refinery import presets
from refinery.operators.records import clean_books
from refinery.plans import publishing
from refinery.plans.exports import read_exports
from refinery.plans.staging import staged_books_from
from refinery.workspace import new_run_dir

COLUMNS = [field.name for field in presets.BOOKS_TABLE_SCHEMA.fields if field.name != "ingested_at"]


def rows(df):
    return sorted(map(repr, map(tuple, df.select(*COLUMNS).collect())))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_newest_file_replaces_the_books_it_mentions(spark, folder):
    merged = publishing.merge_book_exports(spark, folder)
    exported = clean_books(read_exports(spark, folder, "books", with_export_id=True)).collect()
    newest = {}
    for row in exported:
        newest[row["isbn"]] = max(row["export_id"], newest.get(row["isbn"], row["export_id"]))
    newest.pop(None, None)
    expected = [row for row in staged_books_from(spark, folder).select(*COLUMNS).collect() if row["isbn"] not in newest]
    expected += [row for row in exported if row["isbn"] in newest and row["export_id"] == newest[row["isbn"]]]
    assert rows(merged) == sorted(repr(tuple(row[name] for name in COLUMNS)) for row in expected)
    assert merged.columns == [*COLUMNS, "ingested_at", "year_bucket"]
    assert spark.table(publishing.BOOKS_WITHOUT_ISBN_TABLE).count() == sum(row["isbn"] is None for row in exported)

    once = rows(merged)
    exports = read_exports(spark, folder, "books", with_export_id=True)
    first = min(row["export_id"] for row in exported)
    for files in (F.col("export_id") == first, F.col("export_id") > first):
        publishing.merge_books_into_table(spark, exports.where(files), new_run_dir(spark, "merge-again"))
    assert rows(spark.table(publishing.BOOKS_TABLE)) == once


def test_a_failed_merge_leaves_the_table_readable(spark, sf_small):
    count = publishing.publish_books(spark, sf_small).count()
    exports = read_exports(spark, sf_small, "books", with_export_id=True)
    broken = exports.withColumn("title", F.when(F.col("isbn").isNotNull(), F.raise_error(F.lit("unreadable file"))).otherwise(F.col("title")))
    with pytest.raises(Exception, match="unreadable file"):
        publishing.merge_books_into_table(spark, broken, new_run_dir(spark, "merge-broken"))
    assert spark.table(publishing.BOOKS_TABLE).count() == count
