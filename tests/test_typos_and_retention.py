"""Mistyped ISBNs and reader retention against expected SQL, and typing mistakes against every edit."""

import os

import pytest
from refinery.operators.typos import one_mistake_apart


def edits(text, letters):
    """Every text that one typing mistake makes of a text."""
    made = {text[:i] + text[i + 1 :] for i in range(len(text))}
    made |= {text[:i] + c + text[i + k :] for i in range(len(text) + 1) for c in letters for k in (0, 1)}
    made |= {text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(len(text) - 1)}
    return made - {text}


def test_one_mistake_is_one_edit_and_nothing_more(spark):
    texts = ["", "a", "b", "ab", "ba", "aa", "aab", "aba", "baa", "abab", "baba", "bbaa", "abba", "aabb", "ababa"]
    typed = spark.createDataFrame([(t,) for t in texts] + [(None,)], "typed string")
    found = one_mistake_apart(typed, typed.toDF("meant"), "typed", "meant").distinct().collect()
    assert {tuple(row) for row in found} == {(a, b) for a in texts for b in texts if a in edits(b, "ab")}


def test_shortened_texts_are_never_broadcast(spark):
    texts = spark.range(100).selectExpr("cast(id AS string) AS typed")
    found = one_mistake_apart(texts, texts.toDF("meant"), "typed", "meant")
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
