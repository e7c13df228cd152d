"""Physical plan checks: no Python in the data path, one scan per profile, pushed filters, a
broadcast lookup, partial top-k before the shuffle, and pruned partitions."""

import pytest

from refinery.plans import books, changes, graphs, ratings, readers, staging

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        staging.staged_books_from,
        staging.staged_readers_from,
        books.author_book_counts,
        readers.readers_by_location,
        ratings.ratings_by_country,
        ratings.top_books_per_publisher,
        ratings.isbn_validity_report,
        changes.reader_change_sessions,
        changes.rating_change_summary,
        graphs.similar_books,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_in_plan(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_profiles_scan_each_table_once(spark, sf_small):
    assert _plan(books.books_raw_profile(spark, sf_small)).count("FileScan parquet") == 1
    assert _plan(staging.null_profile_of_raw_tables(spark, sf_small)).count("FileScan parquet") == 3


def test_suspect_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(books.suspect_titles(spark, sf_small))
    assert "PushedFilters: [IsNotNull(title), StringContains(title," in plan


def test_reader_lookup_is_broadcast(spark, sf_small):
    plan = _plan(staging.staged_readers_from(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_small):
    plan = _plan(ratings.top_books_per_publisher(spark, sf_small))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_rating_reports_aggregate_before_joining(spark, sf_small):
    plan = _plan(ratings.ratings_by_country(spark, sf_small))
    assert plan.index("partial_count(1)") > plan.index("Join")


def test_cleaning_path_has_no_shuffle(spark, sf_small):
    assert "Exchange" not in _plan(staging.staged_books_from(spark, sf_small))
    from refinery.plans.staging import staged_ratings
    from refinery.sources.tables import read_table

    assert "Exchange" not in _plan(staged_ratings(read_table(spark, sf_small, "rating_records")))
