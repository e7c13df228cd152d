"""Loads from fixed addresses and refreshes that must pass a check first."""

import os

import pytest
from pyspark.sql import functions as F

from refinery.plans import loads, publishing
from refinery.plans.staging import staged_books_from, staged_ratings, staged_readers_from
from refinery.sources.tables import read_table
from refinery.workspace import new_run_dir


def staged(spark, folder):
    ratings = staged_ratings(read_table(spark, folder, "rating_records"))
    return {"books": staged_books_from(spark, folder), "readers": staged_readers_from(spark, folder), "ratings": ratings}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_load_takes_the_latest_staged_rows_from_the_addresses(spark, data_root, name):
    folder = os.path.join(data_root, name)
    found = sorted(map(tuple, loads.load_staged_files(spark, folder).collect()))
    expected = []
    for table, rows in staged(spark, folder).items():
        frame = rows.toPandas()
        expected += [
            (table, column, place, kind, len(frame), int(frame[column].notna().sum()))
            for place, (column, kind) in enumerate(rows.dtypes, start=1)
        ]
    assert found == sorted(expected)
    loads.load_addresses(spark, new_run_dir(spark, "again"))
    assert spark.table("books").count() == spark.table(loads.STAGED["books"]).count()
    partitions = [row[0] for row in spark.sql("SHOW PARTITIONS books").collect()]
    assert any(part.startswith("year_bucket=19") for part in partitions)


def test_unfinished_staging_leaves_the_address_alone(spark, sf_small):
    raw, aliases = loads._records(spark, sf_small), read_table(spark, sf_small, "country_aliases")
    loads.stage_at_addresses(spark, raw, aliases, new_run_dir(spark, "good"))
    rows = spark.table(loads.STAGED["books"]).count()
    broken = raw["books"].limit(5).withColumn("title", F.raise_error(F.lit("made up for this test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        loads.stage_at_addresses(spark, {**raw, "books": broken}, aliases, new_run_dir(spark, "bad"))
    assert spark.table(loads.STAGED["books"]).count() == rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_gate_reports_both_loads_and_publishes_what_passed(spark, data_root, name):
    folder = os.path.join(data_root, name)
    report = loads.gated_refresh(spark, folder).toPandas()
    tables = {"books": publishing.BOOKS_TABLE, "readers": publishing.READERS_TABLE, "ratings": publishing.RATINGS_TABLE}
    for table, rows in staged(spark, folder).items():
        frame, checks = rows.drop("ingested_at").toPandas(), report[report["table_name"] == table]
        values = dict(zip(checks["column_name"], checks["value_after"]))
        assert values.pop(None) == len(frame)
        assert values == pytest.approx(frame.isna().mean().to_dict())
        assert (checks["published"] == checks["passed"].all()).all()
        before = checks.loc[checks["column_name"].isna(), "value_before"].item()
        assert spark.table(tables[table]).count() == (len(frame) if checks["passed"].all() else before)


def test_gate_keeps_good_tables_from_broken_loads(spark, sf_small):
    raw, aliases = loads._records(spark, sf_small), read_table(spark, sf_small, "country_aliases")
    publishing.publish_books(spark, sf_small)
    publishing.publish_readers(spark, sf_small)
    publishing.publish_ratings(spark, sf_small)
    books, ratings = raw["books"].count(), raw["ratings"].count()
    new = {
        "books": raw["books"].withColumn("publisher", F.lit(None).cast("string")),
        "readers": raw["readers"].drop("age"),
        "ratings": raw["ratings"].unionByName(raw["ratings"]),
    }
    report = loads.refresh_if_sound(spark, new, aliases, new_run_dir(spark, "gate")).collect()
    assert {row["table_name"]: row["published"] for row in report} == {"books": False, "readers": False, "ratings": True}
    assert "publisher" in [row["column_name"] for row in report if row["table_name"] == "books" and not row["passed"]]
    assert spark.table(publishing.BOOKS_TABLE).where("publisher IS NOT NULL").count() > 0
    assert spark.table(publishing.BOOKS_TABLE).count() == books
    assert spark.table(publishing.RATINGS_TABLE).count() == 2 * ratings
