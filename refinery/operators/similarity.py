"""Item-to-item cosine similarity of explicit ratings, exact and without pairs of a bulk reader.

Emitting every pair of books a reader rated costs the square of the reader's degree, which one bulk
reader makes quadratic in the data. Two books count as neighbours only with `min_common` common
readers, so some readers of every book may stay silent: put all readers in one order, busiest last, and
leave out the last `min_common - 1` of each book. Of the readers two neighbours share, the first in that
order is never left out at either book, so every neighbour pair is still found. The pairs' products over
readers that were left out are then looked up, at most `2 * (min_common - 1)` per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.ranking import top_n_per_group
from refinery.workspace import ensure_checkpoint_dir

# Books per block of a reader's list. Blocks meet in pairs, so one task pairs at most this many books
# with as many others at a time, however long the list is.
BLOCK_BOOKS = 500


def _pairs_by_reader(ratings: DataFrame, block_books: int) -> DataFrame:
    """Book pairs (i < j) that some reader rated, with their dot product and common readers."""
    blocks = ratings.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_books).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("isbn"), F.col("blocks")).cast("int")
    placed = (
        ratings.join(blocks, "user_id")
        .select("user_id", "isbn", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("user_id", "isbn", "value", "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    )
    a, b = placed.alias("a"), placed.alias("b")
    same_cell = (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.p") == F.col("b.p")) & (F.col("a.q") == F.col("b.q"))
    # Books of one block meet in every cell of that block, but count only in the cell it has to itself.
    once = (F.col("a.own") != F.col("b.own")) | (F.col("a.p") == F.col("a.q"))
    return (
        a.join(b, same_cell & once & (F.col("a.isbn") < F.col("b.isbn")))
        .groupBy(F.col("a.isbn").alias("i"), F.col("b.isbn").alias("j"))
        .agg(F.sum(F.col("a.value") * F.col("b.value")).alias("dot"), F.count(F.lit(1)).alias("common"))
    )


def cosine_neighbours(
    vectors: DataFrame, k: int = 10, min_common: int = 3, block_books: int = BLOCK_BOOKS
) -> DataFrame:
    """Top-k most similar items per item by cosine similarity, among items with at least
    min_common common users.

    vectors: one row per (user_id, isbn, value). Returns isbn, rank, neighbor_isbn, similarity,
    common_raters; ties broken by neighbour isbn.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    norms = (
        vectors.groupBy("isbn")
        .agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"), F.count(F.lit(1)).alias("raters"))
        .where(F.col("raters") >= min_common)
        .select("isbn", "norm")
    )
    degrees = vectors.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    ratings = vectors.join(norms.select("isbn"), "isbn", "left_semi").join(degrees, "user_id").checkpoint()

    busiest = top_n_per_group(ratings, ["isbn"], [F.col("degree").desc(), F.col("user_id").desc()], min_common - 1)
    left_out = busiest.groupBy("isbn").agg(
        F.collect_list(F.struct("user_id", "value")).alias("left_out"),
        F.min(F.struct("degree", "user_id")).alias("first_left_out"),
    )
    books = norms.join(left_out, "isbn").checkpoint()
    speaking = ratings.join(books, "isbn").where(F.struct("degree", "user_id") < F.col("first_left_out"))
    pairs = _pairs_by_reader(speaking.select("user_id", "isbn", "value"), block_books).checkpoint()

    # Readers left out at one of the two books, each once, to be looked up at the other book.
    bi = books.select(F.col("isbn").alias("i"), F.col("left_out").alias("at_i"))
    bj = books.select(F.col("isbn").alias("j"), F.col("left_out").alias("at_j"))
    only_at_j = F.filter("at_j", lambda r: ~F.exists("at_i", lambda s: s["user_id"] == r["user_id"]))
    lookups = (
        pairs.join(bi, "i").join(bj, "j")
        .select("i", "j", F.explode(F.concat(
            F.transform("at_i", lambda r: F.struct(F.col("j").alias("isbn"), r["user_id"].alias("user_id"), r["value"].alias("factor"))),
            F.transform(only_at_j, lambda r: F.struct(F.col("i").alias("isbn"), r["user_id"].alias("user_id"), r["value"].alias("factor"))),
        )).alias("ask"))
        .select("i", "j", "ask.*")
    )
    found = lookups.join(ratings.select("isbn", "user_id", "value"), ["isbn", "user_id"]).select(
        "i", "j", (F.col("factor") * F.col("value")).alias("dot"), F.lit(1).cast("bigint").alias("common")
    )
    totals = (
        pairs.unionByName(found)
        .groupBy("i", "j")
        .agg(F.sum("dot").alias("dot"), F.sum("common").alias("common"))
        .where(F.col("common") >= min_common)
    )

    ni = norms.select(F.col("isbn").alias("i"), F.col("norm").alias("norm_i"))
    nj = norms.select(F.col("isbn").alias("j"), F.col("norm").alias("norm_j"))
    scored = totals.join(ni, "i").join(nj, "j").withColumn("similarity", F.col("dot") / (F.col("norm_i") * F.col("norm_j")))
    directions = F.array(
        F.struct(F.col("i").alias("isbn"), F.col("j").alias("neighbor_isbn")),
        F.struct(F.col("j").alias("isbn"), F.col("i").alias("neighbor_isbn")),
    )
    both = scored.select(F.explode(directions).alias("pair"), "similarity", "common").select("pair.*", "similarity", "common")
    ranked = top_n_per_group(both, ["isbn"], [F.col("similarity").desc(), F.col("neighbor_isbn").asc()], k)
    return ranked.select(
        "isbn", F.col("rank").cast("int").alias("rank"), "neighbor_isbn", "similarity",
        F.col("common").cast("bigint").alias("common_raters"),
    )
