"""Graph and similarity reports on the reader-book rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.ratings import is_explicit
from refinery.operators.graph import bipartite_pagerank, connected_components
from refinery.operators.similarity import cosine_neighbours
from refinery.sources.tables import read_table
from refinery.workspace import ensure_checkpoint_dir


def _ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "rating_records").select("user_id", "isbn", "book_rating")


def reader_book_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readers grouped into connected components of the reader-book graph (every rating row with
    both keys is an edge), labelled by the smallest reader id, with the component's reader count.

    All readers of a book are connected, so each is linked to the book's smallest reader id and the
    components are found among readers alone."""
    readers = _ratings(spark, sf_dir).where(F.col("user_id").isNotNull()).select("user_id", "isbn")
    rated = readers.where(F.col("isbn").isNotNull())
    first = rated.groupBy("isbn").agg(F.min("user_id").alias("first_reader"))
    groups = connected_components(rated.join(first, "isbn"), "user_id", "first_reader")
    users = readers.select("user_id").distinct()
    labels = users.join(groups, users["user_id"] == groups["node"], "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_readers"))
    return labels.join(sizes, "component_id").select("user_id", "component_id", "component_readers")


def book_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stationary PageRank of every book node on the undirected reader-book graph of explicit
    ratings (damping 0.85)."""
    ensure_checkpoint_dir(spark)
    explicit = _ratings(spark, sf_dir).where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull() & is_explicit())
    return bipartite_pagerank(explicit.select("user_id", "isbn").distinct())


def similar_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every book, its ten most similar books by cosine similarity of readers' mean explicit
    ratings, among books sharing at least three raters."""
    explicit = _ratings(spark, sf_dir).where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull() & is_explicit())
    vectors = explicit.groupBy("user_id", "isbn").agg(F.avg("book_rating").alias("value"))
    return cosine_neighbours(vectors, k=10, min_common=3)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB), used by tests: the plain all-pairs formulation on small tables.

SIMILAR_BOOKS_SQL = """
WITH v AS (
    SELECT user_id, isbn, avg(book_rating) AS value FROM rating_records
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10 GROUP BY ALL
), n AS (SELECT isbn, sqrt(sum(value * value)) AS norm FROM v GROUP BY isbn),
p AS (
    SELECT a.isbn AS i, b.isbn AS j, sum(a.value * b.value) AS dot, count(*) AS common
    FROM v a JOIN v b ON a.user_id = b.user_id AND a.isbn <> b.isbn GROUP BY 1, 2 HAVING count(*) >= 3
), s AS (
    SELECT i AS isbn, j AS neighbor_isbn, dot / (ni.norm * nj.norm) AS similarity, common AS common_raters,
           row_number() OVER (PARTITION BY i ORDER BY dot / (ni.norm * nj.norm) DESC, j COLLATE "C") AS rank
    FROM p JOIN n ni ON ni.isbn = p.i JOIN n nj ON nj.isbn = p.j
)
SELECT isbn, rank::INTEGER AS rank, neighbor_isbn, similarity, common_raters FROM s WHERE rank <= 10
"""

# Components as minimum labels spread reader -> book -> reader until no label drops (a recursive
# query keyed by reader, where `recurring.labels` is every reader's current label).
READER_BOOK_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT user_id, isbn FROM rating_records WHERE user_id IS NOT NULL AND isbn IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM rating_records WHERE user_id IS NOT NULL),
labels(user_id, label) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM u
    UNION
    SELECT o.user_id, o.label FROM (
        SELECT e2.user_id, min(l.label) AS label
        FROM labels l JOIN e e1 ON e1.user_id = l.user_id JOIN e e2 ON e2.isbn = e1.isbn
        GROUP BY e2.user_id
    ) o
    JOIN recurring.labels cur ON cur.user_id = o.user_id
    WHERE o.label < cur.label
)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_readers FROM labels
"""
