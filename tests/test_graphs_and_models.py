"""Graph and model queries against brute-force answers computed here with plain Python and numpy."""

import numpy as np
import pandas as pd
import pytest

from oracle import duck
from refinery.operators import graph
from refinery.operators.similarity import cosine_neighbours
from refinery.plans import graphs


def _explicit_pairs(sf_dir):
    return duck(sf_dir).execute(
        "SELECT user_id, isbn, book_rating FROM rating_records "
        "WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10"
    ).fetchdf()


def test_components_match_union_find(spark, sf_odd):
    rows = duck(sf_odd).execute("SELECT user_id, isbn FROM rating_records WHERE user_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, b in rows:
        find(("u", u))
        if b is not None:
            ra, rb = find(("u", u)), find(("b", b))
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for u, _ in rows:
        groups.setdefault(find(("u", u)), set()).add(u)
    expected = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r["user_id"]: (r["component_id"], r["component_readers"]) for r in graphs.reader_book_components(spark, sf_odd).collect()}
    assert got == expected


@pytest.mark.parametrize("edges_per_slot", [3, 100_000])
def test_pagerank_matches_linear_solve(spark, sf_small, monkeypatch, edges_per_slot):
    monkeypatch.setattr(graph, "EDGES_PER_SLOT", edges_per_slot)
    pairs = _explicit_pairs(sf_small)[["user_id", "isbn"]].drop_duplicates()
    nodes = [("u", u) for u in pairs.user_id.unique()] + [("b", b) for b in pairs.isbn.unique()]
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for u, b in pairs.itertuples(index=False):
        adj[ix[("u", u)], ix[("b", b)]] = adj[ix[("b", b)], ix[("u", u)]] = 1
    walk = adj / adj.sum(axis=0)
    rank = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    expected = {b: rank[ix[("b", b)]] for b in pairs.isbn.unique()}
    got = {r["isbn"]: r["rank"] for r in graphs.book_pagerank(spark, sf_small).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) / expected[k] for k in got) < 1e-6


def test_pagerank_needs_no_steps_for_nodes_with_one_edge(spark):
    # Made-up graph: a pair of its own, a book with three readers of nothing else, a reader of three books without others.
    edges = [(1, "a"), (2, "b"), (3, "b"), (4, "b"), (5, "c"), (5, "d"), (5, "e")]
    frame = spark.createDataFrame(edges, "user_id long, isbn string")
    got = {r["isbn"]: r["rank"] for r in graph.bipartite_pagerank(frame, max_iterations=1).collect()}
    nodes = sorted({u for u, _ in edges}) + sorted({b for _, b in edges})
    adj = np.zeros((len(nodes), len(nodes)))
    for u, b in edges:
        adj[nodes.index(u), nodes.index(b)] = adj[nodes.index(b), nodes.index(u)] = 1
    rank = np.linalg.solve(np.eye(len(nodes)) - 0.85 * adj / adj.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    assert got == pytest.approx({b: rank[nodes.index(b)] for b in "abcde"}, rel=1e-12)


@pytest.mark.parametrize("block_books", [2, 500])
def test_similar_items_match_all_pairs_with_busy_readers(spark, block_books):
    # Made-up ratings for the test: five readers rate nearly every book, so many pairs are shared by
    # busy readers only; the others rate a few books each, and some books have too few readers.
    rng = np.random.default_rng(5)
    rows = [(u, f"b{i:02d}", float((u * i) % 10 + 1)) for u in range(5) for i in range(24) if (u + i) % 7]
    rows += [(u, f"b{i:02d}", float(rng.integers(1, 11))) for u in range(10, 40) for i in rng.choice(30, 4, replace=False)]
    vectors = spark.createDataFrame(rows, "user_id long, isbn string, value double")
    got = cosine_neighbours(vectors, k=10, min_common=3, block_books=block_books).toPandas()

    table = pd.DataFrame(rows, columns=["user_id", "isbn", "value"]).pivot(index="isbn", columns="user_id", values="value")
    expected = []
    for isbn in table.index:
        near = []
        for other in table.index.drop(isbn):
            a, b = table.loc[isbn].fillna(0.0).values, table.loc[other].fillna(0.0).values
            common = int(((a > 0) & (b > 0)).sum())
            if common >= 3:
                near.append((-round(a @ b / np.linalg.norm(a) / np.linalg.norm(b), 9), other, common))
        expected += [(isbn, n + 1, other, common, -s) for n, (s, other, common) in enumerate(sorted(near)[:10])]
    assert len(expected) > 100
    assert sorted((r.isbn, r["rank"], r.neighbor_isbn, r.common_raters, round(r.similarity, 9)) for _, r in got.iterrows()) == expected
