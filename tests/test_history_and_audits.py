"""Rating history, load comparison, cover links and model errors against expected SQL and plain Python."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import check_against_sql
from refinery.operators.differences import compare_groups
from refinery.plans import audits, changes
from refinery.plans.exports import read_book_exports
from refinery.plans.staging import staged_books, staged_books_from

CASES = [(changes.rating_history, changes.RATING_HISTORY_SQL), (audits.cover_link_audit, audits.COVER_LINK_AUDIT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_query_matches_expected_sql(spark, data_root, folder, query, sql):
    sf_dir = os.path.join(data_root, folder)
    check_against_sql(query(spark, sf_dir), sf_dir, sql)


def plain_differences(before, after, names):
    """What compare_groups returns, from two lists of rows, by comparing counters."""
    groups, expected = {}, set()
    for side, rows in enumerate((before, after)):
        for row in rows:
            groups.setdefault(row[0], ([], []))[side].append(tuple(row))
    for key, (old, new) in groups.items():
        if Counter(old) != Counter(new):
            change = "changed" if old and new else "added" if new else "removed"
            differing = [name for i, name in enumerate(names) if {row[i] for row in old} != {row[i] for row in new}]
            expected.add((key, change, len(old), len(new), ",".join(differing) if change == "changed" else None))
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_changes_match_plain_counters(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    before, after = (df.drop("ingested_at") for df in (staged_books(read_book_exports(spark, sf_dir)), staged_books_from(spark, sf_dir)))
    found = audits.refresh_changes(spark, sf_dir).collect()
    assert len(found) > 0 and {tuple(row) for row in found} == plain_differences(before.collect(), after.collect(), before.columns)


def test_groups_differ_by_repeats_and_combinations(spark):
    before = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, None), (None, 1, "x"), ("same", 1, "x"), ("same", None, None), ("gone", 1, "x")]
    after = [("a", 2, "x"), ("a", 1, "y"), ("b", 1, None), ("b", 1, None), (None, 1, ""), ("same", None, None), ("same", 1, "x"), ("new", 1, "x")]
    frames = [spark.createDataFrame(rows, "isbn string, year int, title string") for rows in (before, after)]
    found = {tuple(row) for row in compare_groups(*frames, "isbn").collect()}
    assert found == plain_differences(before, after, ["isbn", "year", "title"]) and ("a", "changed", 2, 2, "") in found
    assert compare_groups(frames[0], frames[0], "isbn").collect() == []


def test_values_are_compared_only_for_keys_that_changed(spark, capsys):
    before = spark.createDataFrame([("gone", "a"), ("kept", "a"), ("new title", "a"), (None, "a"), (None, "b")], "isbn string, title string")
    after = spark.createDataFrame([("added", "a"), ("kept", "a"), ("new title", "b"), (None, "a"), (None, "a")], "isbn string, title string")
    changes = compare_groups(before, after, "isbn")
    assert sorted(map(tuple, changes.collect()), key=str) == [
        ("added", "added", 0, 1, None), ("gone", "removed", 1, 0, None), ("new title", "changed", 1, 1, "title"), (None, "changed", 2, 2, "title"),
    ]
    changes.explain("simple")
    assert "LeftSemi" in capsys.readouterr().out
