"""Mergeable document fingerprints: the smallest hashes of a text's word shingles.

The sketch of a text is its `SKETCH_SIZE` smallest distinct shingle hashes. The sketch of several
parts is the smallest hashes of their sketches together, so parts can be fingerprinted apart. Two
sketches estimate how alike their texts are, how much of one the other contains, and each estimates
the number of distinct shingles. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.tables import stored

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
RANGES = 256
RANGE_ROWS = 10_000


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The smallest shingle hashes of a text, ascending.

    Words are separated by white space; a text with fewer words than a shingle is one shingle, so an
    empty or NULL text has the hash of nothing and equals other empty texts.
    """
    words = F.transform(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda word: F.xxhash64(word))

    def shingles(hashes: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (shingle_words - 1), F.lit(1)))
        return F.transform(first, lambda i: F.xxhash64(*(F.get(hashes, i + (k - 1)) for k in range(shingle_words))))

    # A one-element array binds the word hashes to a name, so that they are computed once.
    hashed = F.element_at(F.transform(F.array(words), shingles), 1)
    return F.slice(F.sort_array(F.array_distinct(hashed)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts, from 0 to 1."""
    union = merged(a, b, size)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while they fit the sketch."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has, from 0 to 1."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.least(common / distinct_shingles(a, size), F.lit(1.0))


def as_text(a: Column) -> Column:
    """A sketch as one string: its hashes in hexadecimal, 16 digits each."""
    return F.lower(F.array_join(F.transform(a, lambda value: F.lpad(F.hex(value), 16, "0")), ""))


def with_next_document(docs: DataFrame, ranges: int = RANGES, range_rows: int = RANGE_ROWS) -> DataFrame:
    """doc_id, text and sketch of each document with next_text and next_sketch of the one after it.

    Documents follow each other by ascending doc_id (NULL first, ties by text), and the first follows
    the last. The ids are cut at approximate quantiles into `ranges` ranges, and these into equal widths
    of about `range_rows` documents, which are worked on apart; the first document of each also visits
    the one before it. A NULL text is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    at = F.coalesce("doc_id", F.lit(-(2**63)))
    shares = [i / ranges for i in range(ranges + 1)]
    found = docs.select(F.percentile_approx(at, shares, 100 * ranges).alias("cuts"), F.count(F.lit(1)).alias("rows")).first()
    cuts = F.lit(sorted(set(found["cuts"] or [0]))).cast("array<bigint>")
    widths = max(1, found["rows"] // (ranges * range_rows))
    number = F.size(F.filter(cuts, lambda cut: cut < at))
    low, high = (F.coalesce(F.get(cuts, number - back), at).cast("double") for back in (1, 0))
    part = F.least(F.floor((at - low) * widths / (high - low + 1)), F.lit(widths - 1))
    placed = docs.withColumn("range", (number * widths + part).cast("int"))
    # The range before each one: in the same cut, or else the last range of the cut before (the first follows the last).
    first = placed.groupBy("range").agg(F.min(at).alias("first_id")).withColumn("cut", F.floor(F.col("range") / widths))
    first = stored(first, "first-documents")
    last = [row["last"] for row in first.groupBy("cut").agg(F.max("range").alias("last")).orderBy("cut").collect()]
    ends = F.filter(F.lit(last).cast("array<int>"), lambda end: end < F.col("range"))
    previous = F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(max(last, default=0)))
    earlier = F.lag("range").over(Window.partitionBy("cut").orderBy("range"))
    visits = stored(first.select("first_id", F.coalesce(earlier, previous).alias("range")), "visits")
    guests = (
        docs.join(visits, at == F.col("first_id"))
        .groupBy("range", "doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "text", "range", F.lit(True).alias("guest"))
    )
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return (
        placed.withColumn("guest", F.lit(False))
        .unionByName(guests)
        .repartition("range")
        .withColumn("sketch", sketch(F.col("text")))
        .withColumns({"next_text": F.lead("text").over(order), "next_sketch": F.lead("sketch").over(order)})
        .where("not guest")
        .select("doc_id", "text", "sketch", "next_text", "next_sketch")
    )


def fingerprint_edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the fingerprint of every document reacts to an edit of its last quarter.

    The last quarter of the characters is replaced by as many from the start of the next document (or
    by all of it). Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next, the estimated likeness to the edited text and to the next document.
    """
    docs = with_next_document(spark.read.parquet(f"{folder}/documents.parquet"))
    replaced = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, char_length(text) - char_length(text) div 4)"), F.substring("next_text", F.lit(1), replaced))
    compared = docs.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return compared.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
