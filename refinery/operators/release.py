"""Counts that are safe to share: every published group is large enough to hide a single member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.workspace import ensure_checkpoint_dir


def release_groups(members: DataFrame, columns: Sequence[str], hide: Sequence[str], least: int, name: str) -> DataFrame:
    """Groups of at least `least` members with equal values, coarsened as far as needed.

    Members are grouped by all columns first. Those in groups that are too small are grouped again without the
    first column of `hide`, then without the second too, and so on; a last rest that is still too small is
    withheld. Returns the columns, NULL where hidden, and the number of members under `name`. Each member
    counts once at most. Values must not be NULL, or they could not be told from hidden ones.
    """
    ensure_checkpoint_dir(members.sparkSession)
    rest = members.groupBy(*columns).agg(F.count(F.lit(1)).alias(name)).checkpoint()
    released = rest.where(F.col(name) >= least)
    for column in hide:
        small = rest.where(F.col(name) < least).withColumn(column, F.lit(None).cast(rest.schema[column].dataType))
        rest = small.groupBy(*columns).agg(F.sum(name).alias(name))
        released = released.unionByName(rest.where(F.col(name) >= least))
    return released
