"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. Each delivery of documents is
first reduced to one row per digest, then deduplicated by a sort-merge anti-join with the index, for
which the index itself is never shuffled, and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.tables import shuffle_partitions, stored
from refinery.workspace import new_run_dir


class DigestIndex:
    """The digests of all texts seen so far, kept in a folder that outlives the session.

    Open an index with the bucket count that it was made with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.folder, self.buckets = folder, buckets
        self.table = f"text_digests_{hashlib.md5(folder.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )
        self.spark = spark

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index does not hold, each with its largest doc_id and its rows.

        The delivery is reduced and written first: otherwise Spark joins before it reduces, and all
        copies of a frequent text meet in one task.
        """
        delivered = stored(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
            "delivered-digests",
        )
        known = self.spark.table(self.table).select("digest")
        new = delivered.join(known.hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)

    def rows(self) -> DataFrame:
        """Every indexed digest, read as plain files so that joins may split a digest with many documents."""
        return self.spark.read.schema("digest binary, keep_id long, group_size long").parquet(self.folder)


def text_digest() -> Column:
    """The SHA-256 digest of `text`; a NULL text counts as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def find_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add documents to an index and tell which of them stay.

    Takes `doc_id` (long) and `text`; other columns are ignored. Returns one row per row given:
    doc_id, digest, keep_id (the document that stays among equal texts), group_size and kept. Of
    equal texts in one delivery the largest doc_id stays; a text that an earlier delivery brought
    keeps that delivery's document and size. NULL ids stay only where no equal text has an id.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "text-digests")
    index.add(digests)
    return _judged(digests, index.rows())


def _judged(digests: DataFrame, groups: DataFrame) -> DataFrame:
    return digests.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def find_copies_in_corpus(docs: DataFrame) -> DataFrame:
    """Tell which documents of one corpus stay, as find_exact_copies does with an empty index.

    The corpus is delivered in two parts, larger doc_ids first, so that the index already drops the known
    texts of the second part and the largest doc_id still stays. group_size counts both parts.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "text-digests")
    index = new_index(docs.sparkSession)
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    first = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    index.add(digests.where(first))
    index.add(digests.where(~first))
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    # Written first, so that the join with the documents may split a digest with many of them.
    groups = stored(index.rows().select("digest", "keep_id").join(sizes, "digest"), "digest-groups")
    return _judged(digests, groups)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared folder."""
    return DigestIndex(spark, new_run_dir(spark, "digest-index"), shuffle_partitions(spark))


def mark_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of the same text stays and how many share the text.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (hexadecimal), dropped documents too.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_copies_in_corpus(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
