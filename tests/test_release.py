"""Released reader groups against the same coarsening in plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from refinery.operators.release import release_groups
from refinery.plans.readers import release_readers
from refinery.plans.staging import staged_readers_from


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_released_combination_fits_ten_readers(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = defaultdict(set)
    for row in staged_readers_from(spark, folder).where("user_id IS NOT NULL").collect():
        rows[row["user_id"]].add((row["country"], row["region"], row["city"], row["age"]))
    people = Counter()
    for found in rows.values():
        *place, age = (values.pop() if len(values := set(column)) == 1 else None for column in zip(*found))
        band = str(age // 10 * 10) if age is not None and 5 <= age <= 100 else "Unknown"
        people[(*(value if value is not None else "Unknown" for value in place), band)] += 1
    expected = []
    for hidden in (None, 2, 1, 3, 0):
        if hidden is not None:
            coarser = Counter()
            for key, count in people.items():
                coarser[(*key[:hidden], None, *key[hidden + 1 :])] += count
            people = coarser
        expected += [(*key, count) for key, count in people.items() if count >= 10]
        people = Counter({key: count for key, count in people.items() if count < 10})
    released = [tuple(row) for row in release_readers(spark, folder).collect()]
    assert Counter(released) == Counter(expected) and released


def test_a_rest_that_stays_too_small_is_withheld(spark):
    members = spark.createDataFrame([("a", "x")] * 3 + [("a", "y"), ("a", "z"), ("b", "x")], "first string, second string")
    found = release_groups(members, ["first", "second"], ["second", "first"], 2, "n").collect()
    assert sorted(map(tuple, found), key=str) == [("a", "x", 3), ("a", None, 2)]
    assert release_groups(members.limit(0), ["first", "second"], ["second"], 2, "n").collect() == []
