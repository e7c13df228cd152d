"""Outputs that an earlier process wrote are replaced, and failures on the way leave them as they were."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from refinery import presets
from refinery.operators.graph import connected_components
from refinery.operators.profile import distinct_count_expr
from refinery.plans.exports import audit_landed_exports
from refinery.plans.ratings import sample_ratings, split_valid_ratings
from refinery.sources import sinks
from refinery.sources.csv import land_exports, read_csv_by_header, read_landed_exports
from refinery.sources.sinks import read_latest_parquet, write_parquet
from refinery.workspace import latest_version, new_run_dir

EARLIER = """
import sys
from pyspark.sql import SparkSession
from refinery.sources.sinks import write_parquet
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
write_parquet(spark.range(5), sys.argv[1])
"""


def test_a_folder_of_another_process_is_replaced(spark, tmp_path):
    folder = str(tmp_path / "staged")
    subprocess.run([sys.executable, "-c", EARLIER, folder], check=True, timeout=300)
    assert read_latest_parquet(spark, folder).count() == 5
    kept = latest_version(spark, folder)
    with pytest.raises(Exception):
        write_parquet(spark.range(3).select(F.raise_error(F.lit("stopped halfway")).alias("id")), folder)
    assert latest_version(spark, folder) == kept
    write_parquet(spark.range(100, 102), folder)
    assert {row["id"] for row in read_latest_parquet(spark, folder).collect()} == {100, 101}


def test_audit_reads_long_quoted_fields(spark):
    content = 'User-ID,Location,Age\n1,"' + 'a "" , b\n' * 5000 + '"\n2,x,3\n'
    exports = spark.createDataFrame([(1, "users", content)], "export_id long, dataset string, content string")
    folder = land_exports(exports, "users", new_run_dir(spark, "long_fields"))
    audit = audit_landed_exports(spark, folder, "users").first()
    assert audit["records"] == 2 and audit["short_records"] == 1


def test_landing_and_listing_many_exports_take_few_tasks_and_no_checksums(spark):
    # Made-up ratings, one per export.
    content = F.concat(F.lit("User-ID,ISBN,Book-Rating\n"), "id", F.lit(',"é, ""x""",5'))
    exports = spark.range(300).select(F.col("id").alias("export_id"), F.lit("ratings").alias("dataset"), content.alias("content"))
    folder = land_exports(exports, "ratings", new_run_dir(spark, "many_exports"))
    landed = [os.path.join(place, name) for place, _, names in os.walk(folder) for name in names]
    assert len(landed) == 300 and not any(name.endswith(".crc") for name in landed)
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "listing")
    records = read_landed_exports(spark, folder, presets.RATINGS_SCHEMA, with_export_id=True)
    stages = [stage for job in jobs.getJobIdsForGroup("listing") for stage in jobs.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and sum(jobs.getStageInfo(stage).numTasks for stage in stages) < 300
    assert sorted(map(tuple, records.collect())) == [(n, 'é, "x"', 5, n) for n in range(300)]


def test_sample_does_not_depend_on_file_splits(spark, sf_mid):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, sample_ratings(spark, sf_mid).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_valid_and_quarantined_ratings_are_separate_tables(spark):
    rows = [(1, "a", 5), (None, "a", 5), (1, "a", 99)]
    ratings = spark.createDataFrame(rows, "user_id long, isbn string, book_rating int")
    accepted, quarantined = split_valid_ratings(ratings, new_run_dir(spark, "lanes") + "/ratings")
    assert accepted.columns == ratings.columns and accepted.count() == 1 and quarantined.count() == 2
    accepted, quarantined = split_valid_ratings(ratings.where("false"), new_run_dir(spark, "lanes") + "/ratings")
    assert accepted.count() == quarantined.count() == 0


def test_headers_in_another_order_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n3,4\n")
    with pytest.raises(Exception):
        read_csv_by_header(spark, str(tmp_path)).collect()


def test_distinct_count_of_no_rows_is_zero(spark):
    assert spark.range(0).agg(distinct_count_expr("id")).first()[0] == 0


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 400), (600, 500)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {row["node"]: row["component"] for row in found} == {i: 1 for i in range(2, 201)} | {500: 400, 600: 400}


def test_single_file_is_copied_without_shuffling_rows(spark, tmp_path, monkeypatch):
    plans, write = [], sinks.write_parquet

    def noted(df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, folder)

    monkeypatch.setattr(sinks, "write_parquet", noted)
    folder = sinks.write_parquet_single_file(spark.range(100, numPartitions=4), str(tmp_path / "rows"))
    assert spark.read.parquet(folder).count() == 100
    assert len([name for name in os.listdir(folder) if name.endswith(".parquet")]) == 1
    assert not any("Exchange" in plan for plan in plans)
