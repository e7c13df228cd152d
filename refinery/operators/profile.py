"""Data-quality profiles and simple ranked counts.

Profiles are one aggregate per table (one scan), or metrics observed while a table is written, so
profiling never costs an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_count_expr(*cols: str) -> Column:
    """Exact number of distinct values of the columns, with NULL counted as one value when present.
    (A bare count(DISTINCT c) would skip NULL.)"""
    if len(cols) == 1:
        c = F.col(cols[0])
        return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0)).cast("bigint")
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def null_counts(df: DataFrame) -> list[Column]:
    """One NULL-count expression per column, named after the column."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count of every column in one scan, one output row per column: table_name, column_name,
    null_count, has_nulls. The empty string is not NULL."""
    agg = df.agg(*null_counts(df))
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = agg.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, null_count)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )


def observe_profile(df: DataFrame, name: str, extra: dict[str, Column] | None = None) -> tuple[DataFrame, Observation]:
    """Attach a row count, per-column NULL counts and any extra metrics to df. They are filled in by
    whatever action runs df next (typically its write), so no extra pass is made."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("row_count")]
    metrics += [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in df.columns]
    metrics += [expr.alias(k) for k, expr in (extra or {}).items()]
    return df.observe(obs, *metrics), obs


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key; NULL is a group of its own. Partially aggregated before the shuffle,
    so a hot key never reaches one task as raw rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def order_by_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Largest counts first; ties broken by key ascending with NULL last, so the order is repeatable."""
    return df.orderBy(F.col(name).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def preview_rows(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first n rows. With an order the result is repeatable and Spark plans it as a top-k,
    never a full sort."""
    return (df.orderBy(*order) if order else df).limit(n)
