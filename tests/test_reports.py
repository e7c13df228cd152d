"""Every query that has expected-result SQL is compared with DuckDB over the same tables: the smallest
scale and the odd tables (NULLs, repeated rows and repeated keys)."""

import os

import pytest

from oracle import check_against_sql
from refinery.plans import books, changes, ratings, readers, staging
from refinery.workspace import new_run_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_books_match_expected_sql(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    df = staging.stage_books(spark, sf_dir)
    assert df.columns[-1] == "ingested_at"
    assert df.select("ingested_at").distinct().count() == 1
    check_against_sql(df.drop("ingested_at"), sf_dir, staging.STAGED_BOOKS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_readers_match_expected_sql(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    df = staging.stage_readers(spark, sf_dir)
    assert df.columns == ["user_id", "location", "age", "age_anomaly", "country", "city", "region", "ingested_at"]
    check_against_sql(df.drop("ingested_at"), sf_dir, readers.STAGED_READERS_SQL)


def test_staged_ratings_are_unchanged(spark, sf_odd):
    df = staging.stage_ratings(spark, sf_odd)
    check_against_sql(df.drop("ingested_at"), sf_odd, "SELECT user_id, isbn, book_rating FROM rating_records")


def test_single_file_readers(spark, sf_small):
    import glob

    df = staging.readers_single_file(spark, sf_small)
    files = {f for f in df.inputFiles()}
    assert len(files) == 1
    folder = os.path.dirname(next(iter(files)).replace("file:", ""))
    assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 1
    check_against_sql(df.drop("ingested_at"), sf_small, readers.STAGED_READERS_SQL)


def test_null_profile(spark, sf_odd):
    df = staging.null_profile_of_raw_tables(spark, sf_odd)
    sql = " UNION ALL ".join(
        f"SELECT '{t}', '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FILTER (WHERE {c} IS NULL) > 0 FROM {t}"
        for t, cols in [
            ("book_records", ["isbn", "title", "author", "year", "publisher", "image_url_small", "image_url_medium", "image_url_large"]),
            ("reader_records", ["user_id", "location", "age"]),
            ("rating_records", ["user_id", "isbn", "book_rating"]),
        ]
        for c in cols
    )
    check_against_sql(df, sf_odd, sql)


def test_approximate_answers_within_bounds(spark, sf_odd):
    from oracle import duck

    con = duck(sf_odd)
    exact = con.execute("SELECT count(DISTINCT isbn) FROM rating_records").fetchone()[0]
    est = ratings.approx_distinct_isbns(spark, sf_odd).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    exact_users = dict(con.execute(f"SELECT country, count(DISTINCT user_id) FROM ({readers.STAGED_READERS_SQL}) GROUP BY 1").fetchall())
    for r in readers.approx_readers_per_country(spark, sf_odd).collect():
        assert abs(r["approx_users"] - exact_users[r["country"]]) <= 0.05 * exact_users[r["country"]]
        assert r["approx_users"] <= r["reader_rows"]
    ages = {}
    for country, age in con.execute(f"SELECT country, age FROM ({readers.STAGED_READERS_SQL}) WHERE age IS NOT NULL").fetchall():
        ages.setdefault(country, []).append(age)
    for r in readers.approx_age_quantiles(spark, sf_odd).collect():
        vals = sorted(ages[r["country"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            positions = [i for i, x in enumerate(vals) if x == v]
            assert any(abs(p - q * n) <= max(1, 0.01 * n) for p in positions)


def test_heavy_hitters_and_sample(spark, sf_odd):
    from oracle import duck

    con = duck(sf_odd)
    n = con.execute("SELECT count(*) FROM rating_records").fetchone()[0]
    counts = dict(con.execute("SELECT isbn, count(*) FROM rating_records WHERE isbn IS NOT NULL GROUP BY 1").fetchall())
    got = {r["isbn"]: r["est_count"] for r in ratings.heavy_hitter_books(spark, sf_odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)
    first = sorted(map(tuple, ratings.sample_ratings(spark, sf_odd).collect()), key=repr)
    again = sorted(map(tuple, ratings.sample_ratings(spark, sf_odd).collect()), key=repr)
    assert first == again
    assert abs(len(first) - 0.01 * n) <= 5 * (0.01 * 0.99 * n) ** 0.5


def test_pipeline_invariants(spark, sf_odd):
    """Staging keeps every row, a rerun gives the same rows, and labels are never NULL."""
    from oracle import duck

    con = duck(sf_odd)
    books = staging.stage_books(spark, sf_odd)
    assert books.count() == con.execute("SELECT count(*) FROM book_records").fetchone()[0]
    readers_first = staging.stage_readers(spark, sf_odd).drop("ingested_at")
    readers_again = staging.stage_readers(spark, sf_odd).drop("ingested_at")
    assert readers_first.count() == con.execute("SELECT count(*) FROM reader_records").fetchone()[0]
    assert readers_first.exceptAll(readers_again).count() == 0 and readers_again.exceptAll(readers_first).count() == 0
    assert readers_first.where("country IS NULL OR city IS NULL OR region IS NULL").count() == 0
    assert staging.stage_ratings(spark, sf_odd).count() == con.execute("SELECT count(*) FROM rating_records").fetchone()[0]
    lookup = staging.country_lookup(spark, sf_odd)
    assert lookup.count() == lookup.select("raw_name").distinct().count()


def test_merge_is_idempotent(spark, sf_odd):
    from refinery.sources.tables import read_table

    merged = changes.merge_rating_changes(spark, sf_odd)
    check_against_sql(merged, sf_odd, changes.MERGE_RATING_CHANGES_SQL)
    changes.merge_changes_into_table(spark, changes.RATINGS_TABLE, read_table(spark, sf_odd, "rating_updates"), new_run_dir(spark, "merge"))
    check_against_sql(spark.table(changes.RATINGS_TABLE), sf_odd, changes.MERGE_RATING_CHANGES_SQL)
