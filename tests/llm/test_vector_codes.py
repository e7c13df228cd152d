"""Vector codes against plain rounds over all parts and entries in Python integers."""

import hashlib
import math
import os

import numpy as np
import pytest

from refinery.llm.vector_codes import Blocks, compress_embeddings, encode_vectors, hilbert_keys, train_codebooks, whole_vectors


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (vec_id, vector) rows, comparing every part with every entry."""
    rows = sorted((i, [math.floor(4096 * x) for x in vector]) for i, vector in rows)
    size = len(rows[0][1]) // parts
    cut = [[vector[p * size : (p + 1) * size] for p in range(parts)] for _, vector in rows]
    books = [[cut[e][p] for e in range(min(entries, len(rows)))] for p in range(parts)]
    near = lambda part, book: min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for vector in cut:
                members.setdefault(near(vector[p], book)[1], []).append(vector[p])
            for e, found in members.items():
                book[e] = [sum(column) // len(found) for column in zip(*found)]
    chosen = [[near(vector[p], books[p]) for p in range(parts)] for vector in cut]
    return {i: (bytes(e for _, e in best), sum(d for d, _ in best)) for (i, _), best in zip(rows, chosen)}, books


def test_codes_match_plain_rounds(spark, sf_odd):
    table = spark.read.parquet(os.path.join(sf_odd, "embeddings.parquet")).collect()
    rows = [(r["vec_id"], r["embedding"]) for r in table if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    expected, books = plain_codes(rows, 8, 16, 6)
    labels, totals = {r["vec_id"]: r["label"] for r in table}, {}
    for i, (_, error) in expected.items():
        totals[labels[i]] = totals.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = compress_embeddings(spark, sf_odd).collect()
    assert sorted(map(tuple, found)) == sorted((i, code.hex(), error, totals[labels[i]], digest) for i, (code, error) in expected.items())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(3, [0.5, -0.5]), (1, [0.25, 1.0]), (2, [0.5, -0.5]), (9, [-0.00001, 0.0]), (9, [-0.00001, 0.0])]
    bad = [(0, None), (0, []), (4, [nan, 0.0]), (5, [inf, 0.0]), (6, [None, 0.0]), (7, [1e30, 0.0]), (8, [1.0] * 4)]
    table = spark.createDataFrame([(i, vector, "kept", 0) for i, vector in good + bad], "vec_id long, embedding array<float>, part string, error int")
    vectors = whole_vectors(table)
    assert sorted((r["vec_id"], r["embedding"]) for r in vectors.collect())[-1] == (9, [-1, 0])
    codebooks = train_codebooks(vectors, parts=2, entries=3, rounds=2)
    expected, books = plain_codes(good, 2, 3, 2)
    assert codebooks.tolist() == books
    found = encode_vectors(vectors, codebooks).collect()
    assert len(found) == len(good) and all(r["part"] == "kept" for r in found)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found} == expected
    with pytest.raises(ValueError):
        train_codebooks(vectors, parts=3)
    none = whole_vectors(table.where("false"))
    assert encode_vectors(none, train_codebooks(none)).collect() == []


def test_curve_visits_neighbouring_cells():
    grid = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)], dtype=np.int64)
    path = grid[np.argsort(hilbert_keys(grid), kind="stable")]
    assert len(set(hilbert_keys(grid).tolist())) == len(grid)
    assert (abs(np.diff(path, axis=0)).sum(axis=1) == 1).mean() > 0.95


def test_tight_blocks_list_few_entries():
    draw = np.random.default_rng(1)
    centres = draw.integers(-4000, 4000, (16, 8))
    blocks, _ = Blocks.of(np.repeat(centres, 200, axis=0) + draw.integers(-9, 9, (3200, 8)))
    assert blocks.shortlists(centres).sum(axis=1).mean() < 4
