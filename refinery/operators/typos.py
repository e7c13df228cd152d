"""Texts that differ by a single typing mistake, found by equality joins.

Two texts are one mistake apart only if they become equal by deleting at most one character from each. Both
sides are therefore joined on their texts with up to one character deleted, and the places of the deletions
tell whether a single mistake explains the difference. No pair of texts is compared that shares nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(text: str) -> Column:
    """The text itself (at 0) and the text without each of its characters (at its place, from 1)."""
    whole = F.struct(F.col(text).alias("rest"), F.lit(0).alias("at"), F.lit("").alias("gone"))

    def without(at: Column) -> Column:
        rest = F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
        return F.struct(rest.alias("rest"), at.alias("at"), F.substring(text, at, F.lit(1)).alias("gone"))

    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda at: at > 0)
    return F.concat(F.array(whole), F.transform(places, without))


def one_mistake_apart(typed: DataFrame, meant: DataFrame, typed_text: str, meant_text: str) -> DataFrame:
    """Pairs of rows whose texts differ by one inserted, deleted or replaced character or by two neighbouring
    characters that changed places.

    Returns the columns of both, whose names must differ. Equal texts are no pair, and neither is NULL. A pair
    may come more than once, since several deletions can lead to the same text.
    """
    left = typed.select("*", F.explode(_shortened(typed_text)).alias("_typed")).withColumn("_rest", F.col("_typed.rest"))
    right = meant.select("*", F.explode(_shortened(meant_text)).alias("_meant")).withColumn("_rest", F.col("_meant.rest"))
    a, b = F.col("_typed.at"), F.col("_meant.at")
    swapped = (F.abs(a - b) == 1) & (F.col("_typed.gone") == F.col("_meant.gone"))
    single = (a == 0) | (b == 0) | (a == b) | swapped
    # Shortened texts are many times the size that Spark expects of them, so neither side may be broadcast.
    pairs = left.join(right.hint("merge"), "_rest").where(single & (F.col(typed_text) != F.col(meant_text)))
    return pairs.select(*typed.columns, *meant.columns)
