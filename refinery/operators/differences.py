"""Which groups of rows differ between two loads of a table, and in which columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_groups(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row for each key whose rows differ between two tables with the same columns.

    A key's rows are compared as a whole: their order does not matter, repeated rows count, and NULL equals
    NULL, also as a key. Returns the key, change (`added`, `removed` or `changed`), rows_before, rows_after and
    changed_columns: for changed keys the names of the columns whose distinct values differ, joined by commas,
    which is empty if only the number or the combination of values changed.

    Everything is counted in steps, equal rows first, then equal values, so a key that many rows share (such as
    NULL) never comes together in one group. Values are only compared for keys that changed.
    """
    names = before.columns
    sides = before.withColumns({"_before": F.lit(1), "_after": F.lit(0)}).unionByName(
        after.withColumns({"_before": F.lit(0), "_after": F.lit(1)})
    )
    rows = sides.groupBy(*names).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    groups = rows.groupBy(key).agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"), F.max(F.col("_before") != F.col("_after")).alias("_moved")
    )
    groups = groups.where("_moved")
    changed = groups.where("rows_before > 0 AND rows_after > 0").select(key)
    # NULL matches nothing in this join, so its rows stay where they are.
    compared = rows.join(changed, key, "left_semi").unionByName(rows.where(F.col(key).isNull()))
    values = F.posexplode(F.array(*(F.col(name).cast("string") for name in names))).alias("_column", "_value")
    held = compared.select(key, "_before", "_after", values).groupBy(key, "_column", "_value").agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after")
    )
    columns = held.where((F.col("_before") > 0) != (F.col("_after") > 0)).groupBy(F.col(key).alias("_key")).agg(
        F.sort_array(F.collect_set("_column")).alias("_changed")
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    found = F.coalesce("_changed", F.array().cast("array<int>"))
    listed = F.array_join(F.transform(found, lambda place: F.get(F.array(*map(F.lit, names)), place)), ",")
    return groups.join(columns, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, change.alias("change"), "rows_before", "rows_after", F.when(change == "changed", listed).alias("changed_columns")
    )
