"""Near-duplicates by SimHash, found through an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most two bits differ in at most two of their eight bytes,
so they share at least six bytes in place. The index therefore lists every fingerprint under each
choice of six positions with the bytes it holds there: two fingerprints stand in one list exactly
when they reach that count of shared positional bytes. Within a list they can only differ in the two
bytes left over, and a pair is verified there by meeting on a value that is within one bit of both.
Every such value links its fingerprints to the smallest of them, so a large cluster gives links in
proportion to its size and never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.tables import free_worker, shuffle_partitions, stored, whole_groups
from refinery.operators.graph import connected_components

SHINGLE_WORDS = 3
SEED = 42
LIST_ROWS = 50_000

#: The two byte positions that each family of index lists leaves free.
_FREE_BYTES = list(combinations(range(8), 2))
#: For each family, the changes of at most one bit within its free bytes.
_FLIPS = np.array(
    [[0, *(1 << (8 * byte + bit) for byte in free for bit in range(8))] for free in _FREE_BYTES], dtype=np.uint64
)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if it is set in over half of the shingle hashes.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(len(words) - shingle_words + 1, 1)
    ends = list(accumulate(len(word) + 1 for word in words))
    shingles = map(slice, [0, *ends[: count - 1]], [end - 1 for end in ends[-count:]])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, shingles), repeat(SEED)), np.uint64, count)
    votes = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        for batch in batches:
            texts = (text.encode() if isinstance(text, str) else b"" for text in batch["text"])
            prints = np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": prints.view(np.int64)})

    return compute


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the fingerprints of each index list that differ in at most two bits."""
    for lists in whole_groups(batches, "posting", LIST_ROWS):
        lists = lists[lists["posting"].duplicated(keep=False)]
        prints = lists["print"].to_numpy().view(np.uint64)
        near = prints[:, None] ^ _FLIPS[lists["family"].to_numpy()]
        meeting = pd.DataFrame(
            {
                "family": np.repeat(lists["family"].to_numpy(), near.shape[1]),
                "value": near.ravel(),
                "a": np.repeat(lists["print"].to_numpy(), near.shape[1]),
            }
        )
        meeting["b"] = meeting.groupby(["family", "value"])["a"].transform("min")
        yield meeting.loc[meeting["a"] != meeting["b"], ["a", "b"]].drop_duplicates()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two differing bits.

    Takes `doc_id` (long) and `text`; other columns are ignored. Returns doc_id, print (the
    fingerprint as a signed long) and component_id, the smallest doc_id of the group, for every row
    given. A NULL text has no words, and all texts without words are one group. A NULL doc_id never
    names a group unless no row of it has one.
    """
    spark = docs.sparkSession
    prints = stored(
        docs.select("doc_id", "text").mapInPandas(_fingerprints(shingle_words), "doc_id long, print long"), "simhash"
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    masks = [~sum(255 << (8 * byte) for byte in free) & (2**64 - 1) for free in _FREE_BYTES]
    kept_bytes = F.array(*(F.lit(mask - 2**64 if mask >= 2**63 else mask) for mask in masks))
    postings = distinct.select("print", F.posexplode(kept_bytes).alias("family", "mask")).select(
        "print", "family", F.xxhash64("family", F.col("print").bitwiseAND(F.col("mask"))).alias("posting")
    )
    links = (
        postings.repartition(shuffle_partitions(spark), "posting")
        .sortWithinPartitions("posting")
        .mapInPandas(_links, "a long, b long")
        .distinct()
    )
    groups = connected_components(links, "a", "b")
    named = (
        distinct.join(groups, distinct["print"] == groups["node"], "left")
        .select("print", "first_id", F.coalesce("component", "print").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select("doc_id", "print", "component_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that
    the document reaches over fingerprints with at most two differing bits.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
