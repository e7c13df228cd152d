"""Graph algorithms on the bipartite reader-book rating graph, as iterated DataFrame joins and
aggregations. State is checkpointed to the shared checkpoint folder every round, which
cuts the lineage (plans stay small) and lets a lost executor recompute only the current round.

Hot nodes (the bulk reader, the bestselling book) only ever appear as join keys against a side
with one row per key, and every message sum is an aggregate that combines partially before the
shuffle, so no task receives a hot node's raw edges as one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from refinery.operators.keys import index_keys
from refinery.workspace import ensure_checkpoint_dir

# Edges of one node that share a partition; a node with more is spread over several.
EDGES_PER_SLOT = 100_000


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph given as pairs of node ids, numbers or text.

    Alternates two steps that only ever replace a node's edges by edges to smaller nodes: each node
    first hands its smallest neighbour to its larger neighbours, then links its smaller neighbours to
    the smallest of them. A path of n nodes settles in about log(n) rounds, and no step holds a
    node's neighbours in one row. Returns (node, component) with component the smallest node id, for
    every node that is not the smallest of its own component.
    """
    pairs = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller")
    )
    links, seen = _checkpoint(pairs.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("smaller").alias("node"), F.col("node").alias("smaller")))
        lowest = both.groupBy("node").agg(F.least(F.min("smaller"), F.col("node")).alias("lowest"))
        handed = (
            both.join(lowest, "node").where("smaller > node").select(F.col("smaller").alias("node"), F.col("lowest").alias("smaller"))
        )
        handed = _checkpoint(handed.distinct())
        lowest = handed.groupBy("node").agg(F.min("smaller").alias("lowest"))
        joined = handed.join(lowest, "node").where("smaller > lowest").select(F.col("smaller").alias("node"), "lowest")
        state = Observation()
        links = _checkpoint(
            joined.unionByName(lowest)
            .distinct()
            .select("node", F.col("lowest").alias("smaller"))
            .observe(state, F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("node", "smaller").cast("decimal(20,0)")).alias("digest"))
        )
        if state.get == seen:
            return links.select("node", F.col("smaller").alias("component"))
        seen = state.get


def _slots(degree: str) -> Column:
    """Over how many slots a node's edges are spread: one, unless the node is hot."""
    return F.ceil(F.col(degree) / EDGES_PER_SLOT)


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 10_000
) -> DataFrame:
    """PageRank of the books in an undirected graph given as distinct (user_id, isbn) edges.

    Solves r = (1 - d) / N + d * W r over all N readers and books, where W moves each node's rank evenly
    to its neighbours. Rank flows from books to readers and back, so readers can be eliminated: the book
    ranks solve x = f(x), where f sends ranks to the readers and returns them. f is linear with real
    eigenvalues in [0, d^2], for which Chebyshev semi-iteration needs about 20 steps:
        x(k+1) = w(k+1) * (g * (f(x(k)) - x(k)) + x(k) - x(k-1)) + x(k-1),
        g = 2 / (2 - d^2),  s = d^2 / (2 - d^2),  w1 = 1,  w2 = 1 / (1 - s^2 / 2),  w(k+1) = 1 / (1 - s^2 w(k) / 4).
    It ends when a step changes the ranks by less than tolerance in total. Returns (isbn, rank).

    A leaf is a book with one reader, or a reader of one book that has others. It returns a fixed part of what its
    neighbour sends, so leaves are solved within their neighbours and only edges between other nodes take part in the
    steps. For a node with l leaves and S received from the others, the share that goes to each neighbour is
        (b * (1 + d * l) + d * S) / (degree - d^2 * l),  b = (1 - d) / N.
    This keeps the eigenvalues of f in the same range.

    The edges are partitioned once by book and once by reader, a hot node's over several partitions. A
    step moves only the nodes' shares and the partial sums per partition.
    """
    spark = edges.sparkSession
    numbers = _checkpoint(index_keys(edges, "isbn", "book"))
    pairs = edges.join(numbers, "isbn").select("user_id", "book")
    of_reader = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("reader_degree"))
    of_book = pairs.groupBy("book").agg(F.count(F.lit(1)).alias("book_degree"))
    pairs = _checkpoint(pairs.join(of_reader, "user_id").join(of_book, "book"))
    leaf_book = F.col("book_degree") == 1
    leaf_reader = ~leaf_book & (F.col("reader_degree") == 1)
    readers = _checkpoint(pairs.groupBy("user_id", "reader_degree").agg(F.count_if(leaf_book).alias("reader_leaves")))
    books = _checkpoint(pairs.groupBy("book", "book_degree").agg(F.count_if(leaf_reader).alias("book_leaves")))
    inner = pairs.where(~leaf_book & ~leaf_reader).join(readers.select("user_id", "reader_leaves"), "user_id")

    def placed(node: str, degree: str, other: str, *carried: str) -> DataFrame:
        slot = F.pmod(F.xxhash64(other), _slots(degree)).alias("slot")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return inner.select(node, other, *carried, slot).repartition(parts, node, "slot").persist()

    def send(shares: DataFrame, routes: DataFrame, node: str, degree: str, to: str, *carried: str) -> DataFrame:
        """What each node on the other side receives, given (node, degree, share). The hint keeps the
        edges where they are: only the shares are moved to them."""
        slots = F.explode(F.sequence(F.lit(0).cast("bigint"), _slots(degree) - 1)).alias("slot")
        return (
            routes.join(shares.select(node, "share", slots).hint("shuffle_hash"), [node, "slot"])
            .groupBy(to)
            .agg(F.sum("share").alias("received"), *[F.max(name).alias(name) for name in carried])
        )

    by_book = placed("book", "book_degree", "user_id", "reader_degree", "reader_leaves")
    by_reader = placed("user_id", "reader_degree", "book")
    n = books.count() + readers.count()
    base = F.lit((1.0 - damping) / max(n, 1))
    gain, spread = 2.0 / (2.0 - damping**2), damping**2 / (2.0 - damping**2)

    def share(received: Column, degree: str, leaves: str) -> Column:
        return (base * (1 + damping * F.col(leaves)) + damping * received) / (F.col(degree) - damping**2 * F.col(leaves))

    def to_readers(state: DataFrame) -> DataFrame:
        out = state.select("book", "book_degree", (F.col("rank") / F.col("book_degree")).alias("share"))
        return send(out, by_book, "book", "book_degree", "user_id", "reader_degree", "reader_leaves")

    start, kept = F.lit(1.0 / max(n, 1)), ["book", "book_degree", "book_leaves"]
    between = books.where(~leaf_book & (F.col("book_leaves") < F.col("book_degree")))
    state, weight = between.select(*kept, start.alias("rank"), start.alias("before")), 1.0
    for step in range(max_iterations):
        if step:
            weight = 1.0 / (1.0 - spread**2 * weight / (2.0 if step == 1 else 4.0))
        back = to_readers(state).select(
            "user_id", "reader_degree", share(F.col("received"), "reader_degree", "reader_leaves").alias("share")
        )
        received = send(back, by_reader, "user_id", "reader_degree", "book")
        returned = F.col("book_degree") * share(F.col("received"), "book_degree", "book_leaves")
        moved = gain * (returned - F.col("rank")) + F.col("rank") - F.col("before")
        change = Observation()
        state = _checkpoint(
            state.join(received, "book")
            .select(*kept, (weight * moved + F.col("before")).alias("rank"), F.col("rank").alias("before"))
            .observe(change, F.sum(F.abs(F.col("rank") - F.col("before"))).alias("total"))
        )
        if (change.get["total"] or 0.0) < tolerance:
            received = readers.join(to_readers(state).select("user_id", "received"), "user_id", "left")
            shares = received.select(
                "user_id", share(F.coalesce("received", F.lit(0.0)), "reader_degree", "reader_leaves").alias("share")
            )
            leaves = pairs.where(leaf_book).join(shares, "user_id").select("book", (base + damping * F.col("share")).alias("rank"))
            alone = books.where(~leaf_book & (F.col("book_leaves") == F.col("book_degree"))).select(
                "book", (F.col("book_degree") * share(F.lit(0.0), "book_degree", "book_leaves")).alias("rank")
            )
            ranks = _checkpoint(state.select("book", "rank").unionByName(leaves).unionByName(alone))
            by_book.unpersist()
            by_reader.unpersist()
            return ranks.join(numbers, "book").select("isbn", "rank")
    raise RuntimeError(f"pagerank did not converge in {max_iterations} steps")
