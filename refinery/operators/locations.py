"""Reader locations: splitting free text into parts, matching the country against an alias lookup,
and deriving city and region labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import presets
from refinery.functions.text import display_label, normalize_token

# A comma and any white space after it separates location parts; empty parts are kept.
LOCATION_SEPARATOR = ",[ \\t\\n\\x0B\\f\\r]*"

# Largest lookup that is sent whole to every executor; a bigger one is joined by shuffle instead.
MAX_BROADCAST_LOOKUP_ROWS = 1_000_000


class ConflictingLookupError(ValueError):
    """One lookup key names two different values."""


def location_parts(location: Column) -> Column:
    """The normalised parts of a location as one array; NULL for a NULL location."""
    return F.transform(F.split(location, LOCATION_SEPARATOR, -1), lambda part: normalize_token(part))


def country_part(parts: Column) -> Column:
    """The part that should name the country: the last one."""
    return F.element_at(parts, -1)


def city_label(parts: Column) -> Column:
    """The first part, or the second one where three or more parts start with a street or postcode."""
    starts_with_address = (F.size(parts) >= 3) & F.coalesce(F.get(parts, 0).rlike("[0-9]"), F.lit(False))
    return display_label(F.get(parts, F.when(starts_with_address, 1).otherwise(0)))


def region_label(parts: Column) -> Column:
    """The part before the country, or the unknown label where the country stands alone."""
    return display_label(F.get(parts, F.size(parts) - 2))


def builtin_country_aliases(
    spark: SparkSession,
    names: tuple[str, ...] = presets.COUNTRY_NAMES,
    aliases: dict[str, tuple[str, ...]] = presets.COUNTRY_ALIASES,
) -> DataFrame:
    """The built-in alias table as (alias, country) rows: every country name as its own alias,
    plus the listed alias spellings. Feed it to build_country_lookup when no alias table exists.
    The rows are a small local relation, built on the driver from the fixed lists."""
    rows = [(n, n) for n in names] + [(a, c) for c, spellings in aliases.items() for a in spellings]
    return spark.createDataFrame(rows, "alias string, country string")


def build_country_lookup(aliases: DataFrame, alias: str = "alias", country: str = "country") -> DataFrame:
    """The country dimension: one row per normalised alias key with its canonical country.

    Repeated rows and case or space variants collapse. A key that names two countries raises
    ConflictingLookupError, so joining to the result never multiplies rows. Grouping partially
    aggregates before the shuffle; the check is one small action.
    """
    keyed = aliases.select(
        normalize_token(F.col(alias)).alias("raw_name"), F.col(country).alias("clean_country")
    ).where(F.col("raw_name").isNotNull())
    grouped = keyed.groupBy("raw_name").agg(
        F.min("clean_country").alias("clean_country"),
        F.max("clean_country").alias("max_country"),
    )
    conflicts = grouped.where(F.col("clean_country") != F.col("max_country")).select("raw_name").limit(5).collect()
    if conflicts:
        keys = ", ".join(repr(r["raw_name"]) for r in conflicts)
        raise ConflictingLookupError(f"country lookup keys with more than one country: {keys}")
    return grouped.select("raw_name", "clean_country")


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    lookup_key: str,
    value: str,
    out: str,
    default: str = presets.UNKNOWN_LABEL,
    max_broadcast_rows: int = MAX_BROADCAST_LOOKUP_ROWS,
) -> DataFrame:
    """Left join df to a lookup with unique keys and add `out`: the looked-up value, or `default`
    when the key is NULL or missing. The row count never changes.

    The lookup is broadcast only after its row count is checked against max_broadcast_rows;
    beyond that it is joined by shuffle, which still scales.
    """
    small = lookup.select(F.col(lookup_key).alias("__lookup_key"), F.col(value).alias("__lookup_value"))
    rows = small.count()
    side = F.broadcast(small) if rows <= max_broadcast_rows else small
    joined = df.withColumn("__key", key).join(side, F.col("__key") == F.col("__lookup_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__lookup_value"), F.lit(default))).drop(
        "__key", "__lookup_key", "__lookup_value"
    )


def locate_readers(df: DataFrame, lookup: DataFrame, location: str = "location") -> DataFrame:
    """Add country, city and region to reader rows. A NULL location gives the unknown label for
    all three."""
    parts = location_parts(F.col(location))
    located = df.withColumns({"city": city_label(parts), "region": region_label(parts)})
    return lookup_join(located, country_part(parts), lookup, "raw_name", "clean_country", "country")
