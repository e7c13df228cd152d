"""Exact, near and passage duplicates against brute force on small tables with odd rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm.exact_dedup import DigestIndex, find_exact_copies, mark_exact_copies, new_index
from refinery.llm.fm_index import FmIndex
from refinery.llm.simhash import fingerprint, near_duplicate_groups
from refinery.llm.substrings import _RUNS, _find_runs, _split_busy_routes, with_repeated_spans, without_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, count):
    """Made-up words for the tests."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéß", k=draw.randrange(1, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_rows():
    shared, long_text = " ".join(words(1, 70)), " ".join(words(2, 30_000))
    rows = [(1, shared), (2, "x " + shared + " y\n z"), (3, shared), (4, None), (5, ""), (6, "   \t\n"), (7, long_text)]
    rows += [(8, long_text.replace(" ", "  ", 5)), (9, "a b"), (10, "a b"), (None, shared), (3, shared), (3, "other"), (11, "ab " * 400)]
    rows += [(20 + i, f"start {i} " + shared + f" end {i}") for i in range(12)] + [(40, "ab " * 500)]
    return rows


def removed_words(rows, window):
    """Word positions that a window starting in a smaller document covers, by comparing all windows."""
    first, split = {}, [WORD.findall(text or "") for _, text in rows]
    for (doc_id, _), found in zip(rows, split):
        for i in range(len(found) - window + 1):
            key = tuple(found[i : i + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    return [
        {
            i + k
            for i in range(len(found) - window + 1)
            if doc_id is not None and first[tuple(found[i : i + window])] < doc_id
            for k in range(window)
        }
        for (doc_id, _), found in zip(rows, split)
    ]


@pytest.mark.parametrize("busy_route", [20_000, 3])
def test_repeated_spans_match_all_windows(documents, odd_rows, busy_route):
    expected = {(i, text): found for (i, text), found in zip(odd_rows, removed_words(odd_rows, 50))}
    found = with_repeated_spans(documents(odd_rows), busy_route=busy_route).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        covered = {k for span in row["spans"] or [] for k in range(span["start"], span["stop"])}
        assert covered == expected[row["doc_id"], row["text"]]


def test_busy_routes_are_split_however_many_runs_there_are(documents):
    phrase = " ".join(words(4, 45))
    rows = [(i, " ".join(words(100 + i, 10)) + f" {phrase} " + " ".join(words(200 + i, 10))) for i in range(40)]
    named = documents(rows).select(F.col("doc_id").alias("id_key"), F.xxhash64("text").alias("version"), "text")
    runs = named.mapInPandas(_find_runs(50), _RUNS)
    others = named.sparkSession.range(1_000_000).selectExpr(
        "id as id_key", "id as version", "id as route", "id as content", "0 as start", "1 as windows"
    )
    largest = lambda found: found.groupBy("route").agg(F.countDistinct("content").alias("n")).agg(F.max("n")).first()[0]
    assert 3 < largest(runs) < 100
    split = _split_busy_routes(runs.unionByName(others), named, 50, 3)
    assert largest(split) <= 3
    windows = split.where("version not between 0 and 999999").agg(F.sum("windows")).first()[0]
    assert windows == sum(len(text.split()) - 49 for _, text in rows)


def test_cutting_keeps_other_words_and_spacing(documents):
    shared = " ".join(words(3, 60))
    cut = {r["doc_id"]: r for r in without_repeated_spans(documents([(1, shared), (2, f"a\n b {shared} c  d"), (3, shared)])).collect()}
    assert cut[1]["text"] == shared and cut[2]["text"] == "a\n b c  d" and cut[3]["text"] == ""
    assert cut[2]["source"] == "route"


def test_repeated_spans_of_no_documents(documents):
    assert with_repeated_spans(documents([])).collect() == []


def test_index_finds_the_first_owner_of_each_window():
    draw = np.random.default_rng(0)
    for depth in (1, 3, 6):
        runs = [draw.integers(1, 4, draw.integers(depth, 15)) for _ in range(10)]
        owners = draw.integers(0, 9, len(runs))
        symbols = np.concatenate([[*run, 0] for run in runs])
        ends = np.cumsum([len(run) + 1 for run in runs]) - 1
        starts = ends - [len(run) for run in runs]
        found = FmIndex(symbols, np.repeat(owners, ends - starts + 1), depth).first_owners(symbols, starts, ends)
        for run, start in zip(runs, starts):
            for i in range(len(run) - depth + 1):
                window = run[i : i + depth].tolist()
                holders = [o for other, o in zip(runs, owners) for k in range(len(other)) if other[k : k + depth].tolist() == window]
                assert found[start + i] == min(holders)


def test_near_duplicate_groups_match_all_pairs(documents, odd_rows):
    base = words(4, 300)
    near = [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 60, 2)]
    rows = odd_rows + near
    prints = [fingerprint((text or "").encode()) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    found = near_duplicate_groups(documents(rows)).collect()
    key = lambda r: (str(r[0]), r[1], str(r[2]))
    expected = [(i, p - 2**64 if p >= 2**63 else p, smallest[g]) for (i, _), p, g in zip(rows, prints, group)]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert near_duplicate_groups(documents([])).collect() == []


def test_exact_copies_within_and_across_deliveries(documents, spark):
    index = new_index(spark)
    first = {r["doc_id"]: r for r in find_exact_copies(documents([(1, "a"), (2, "a"), (3, None), (4, ""), (5, "A")]), index).collect()}
    assert [(i, r["keep_id"], r["group_size"], r["kept"]) for i, r in sorted(first.items())] == [
        (1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True)
    ]
    reopened = DigestIndex(spark, index.folder, index.buckets)
    second = {r["doc_id"]: r["kept"] for r in find_exact_copies(documents([(9, "a"), (10, "new"), (10, "new")]), reopened).collect()}
    assert second == {9: False, 10: True}
    assert reopened.rows().count() == 4
    assert find_exact_copies(documents([]), reopened).collect() == []


def test_a_corpus_meets_its_own_digests_in_the_index(documents, spark, tmp_path, monkeypatch):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, "c"), (6, "a"), (7, "b"), (8, ""), (None, "c"), (None, "d")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    known, add = [], DigestIndex.add
    monkeypatch.setattr(DigestIndex, "add", lambda index, digests: (known.append(spark.table(index.table).count()), add(index, digests)))
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in mark_exact_copies(spark, str(tmp_path)).collect()}
    assert found == {
        (1, 6, 3, False), (3, 6, 3, False), (6, 6, 3, True), (2, 7, 2, False), (7, 7, 2, True), (4, 8, 2, False),
        (8, 8, 2, True), (5, 5, 2, True), (None, 5, 2, False), (None, None, 1, True),
    }
    assert max(known) > 0
