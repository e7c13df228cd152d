"""Reports over reader records: where readers live, age bands, alias curation and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery import presets
from refinery.functions.buckets import range_bucket
from refinery.operators.attributes import resolve_per_key
from refinery.operators.locations import build_country_lookup, country_part, location_parts, lookup_join
from refinery.operators.release import release_groups
from refinery.plans.staging import staged_readers_from
from refinery.sources.tables import read_table

# Relative standard error of the distinct-count sketch: 1 %, so a 5 % error bound holds with a
# wide margin.
SKETCH_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Fewest readers that a combination of place and age may stand for outside.
RELEASED_READERS = 10


def readers_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged reader rows and distinct readers per (country, region, city). Distinct readers are
    counted in two aggregation steps so a large city never reaches one task as raw rows."""
    staged = staged_readers_from(spark, sf_dir).select("country", "region", "city", "user_id")
    per_user = staged.groupBy("country", "region", "city", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("country", "region", "city").agg(
        F.sum("n").cast("bigint").alias("reader_rows"),
        F.count("user_id").cast("bigint").alias("distinct_users"),
    )


def readers_per_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged readers and age anomalies per ten-year age band, with overflow and NULL bands."""
    staged = staged_readers_from(spark, sf_dir)
    banded = staged.select(range_bucket("age", presets.READER_AGE_BANDS).alias("age_bucket"), "age_anomaly")
    return banded.groupBy("age_bucket").agg(
        F.count(F.lit(1)).alias("reader_rows"),
        F.sum("age_anomaly").cast("bigint").alias("anomalies"),
    )


def unmatched_country_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised last location parts that match no alias, most frequent first: the work list for
    curating the alias table."""
    raw = read_table(spark, sf_dir, "reader_records").where(F.col("location").isNotNull())
    split = raw.select("user_id", country_part(location_parts(F.col("location"))).alias("last_part"))
    lookup = build_country_lookup(read_table(spark, sf_dir, "country_aliases"))
    matched = lookup_join(split, F.col("last_part"), lookup, "raw_name", "clean_country", "country", default="")
    unmatched = matched.where(F.col("country") == "").select("last_part", "user_id")
    per_user = unmatched.groupBy("last_part", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy("last_part").agg(
        F.sum("n").cast("bigint").alias("reader_rows"),
        F.count("user_id").cast("bigint").alias("distinct_users"),
    )
    return counts.orderBy(F.col("reader_rows").desc(), F.col("last_part").asc())


def reader_location_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of the location text the alias table explains: reader rows per number of location
    parts and country outcome (`matched` an alias, `unmatched`, `empty` last part, `missing`
    location), with their share of all reader rows."""
    raw = read_table(spark, sf_dir, "reader_records").select("user_id", "location")
    parts = location_parts(F.col("location"))
    split = raw.withColumns({"parts": F.when(F.col("location").isNotNull(), F.size(parts)), "last_part": country_part(parts)})
    lookup = build_country_lookup(read_table(spark, sf_dir, "country_aliases"))
    matched = lookup_join(split, F.col("last_part"), lookup, "raw_name", "clean_country", "country", default="")
    outcome = (
        F.when(F.col("location").isNull(), "missing")
        .when(F.col("country") != "", "matched")
        .when(F.col("last_part") == "", "empty")
        .otherwise("unmatched")
    )
    counts = matched.groupBy(F.col("parts"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("reader_rows")
    )
    # One row per (parts, outcome): the total over this small frame is a cheap window.
    total = F.sum("reader_rows").over(Window.partitionBy())
    return counts.select("parts", "outcome", "reader_rows", (F.col("reader_rows") / total).cast("double").alias("share"))


def duplicate_reader_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reader ids with more than one record, and how many distinct (location, age) versions they
    carry (1 means exact copies only)."""
    raw = read_table(spark, sf_dir, "reader_records").where(F.col("user_id").isNotNull())
    per_version = raw.groupBy("user_id", "location", "age").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("user_id")
        .agg(
            F.sum("n").cast("bigint").alias("record_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        )
        .where(F.col("record_count") >= 2)
    )


def approx_readers_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact reader rows and an estimate of distinct readers per country from a mergeable sketch
    (HyperLogLog++), never above the row count."""
    staged = staged_readers_from(spark, sf_dir)
    agg = staged.groupBy("country").agg(
        F.count(F.lit(1)).alias("reader_rows"),
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("approx_users"),
    )
    return agg.select(
        "country", "reader_rows", F.least(F.col("approx_users"), F.col("reader_rows")).cast("bigint").alias("approx_users")
    )


def approx_age_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate age quartiles per country from a mergeable quantile sketch."""
    staged = staged_readers_from(spark, sf_dir).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = staged.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "country",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def release_readers(spark: SparkSession, sf_dir: str, least: int = RELEASED_READERS) -> DataFrame:
    """Readers per country, region, city and ten-year age band, to share outside.

    Where a combination has fewer than `least` readers, its city is hidden, then region, age band and country,
    until it has enough; what is left then is withheld. Rows of a reader that disagree make a value unknown."""
    unknown = F.lit(presets.UNKNOWN_LABEL)
    places = {"country": unknown, "region": unknown, "city": unknown}
    readers = resolve_per_key(staged_readers_from(spark, sf_dir), "user_id", {**places, "age": F.lit(None).cast("int")})
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    plausible = F.col("age").between(presets.AGE_ANOMALY_LOW, presets.AGE_ANOMALY_HIGH)
    banded = readers.select(*places, F.when(plausible, decade).otherwise(unknown).alias("age_band"))
    return release_groups(banded, banded.columns, ["city", "region", "age_band", "country"], least, "readers")


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for staged readers and the exact reports, used by tests.

_WS = "[ \\t\\n\\v\\f\\r]"
_KEY = "trim(lower(translate({x}, ',\"\\', '')), ' ')"
_LABEL = (
    "CASE WHEN {t} IS NULL OR {t} IN ('n/a', 'null', 'none', 'unknown', '', ' ', 'n/a,') THEN 'Unknown' "
    "WHEN {t} IN ('ny', 'nyc', 'la', 'dc', 'sf', 'usa', 'uk', 'uae', 'eu') THEN upper({t}) "
    "ELSE array_to_string(list_transform(string_split({t}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END"
)

STAGED_READERS_SQL = f"""
WITH lk AS (
    SELECT DISTINCT {_KEY.format(x="alias")} AS k, country FROM country_aliases
), parts AS (
    SELECT user_id, location, age,
           regexp_split_to_array(location, ',{_WS}*') AS p
    FROM reader_records
), keyed AS (
    SELECT user_id, location, age,
           CASE WHEN location IS NULL THEN NULL ELSE len(p) END AS n,
           {_KEY.format(x="p[1]")} AS first_part,
           {_KEY.format(x="p[2]")} AS second_part,
           {_KEY.format(x="p[len(p)]")} AS last_part,
           CASE WHEN len(p) >= 2 THEN {_KEY.format(x="p[len(p) - 1]")} END AS pre_last_part,
           trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS age_text
    FROM parts
), aged AS (
    SELECT *,
           CASE WHEN regexp_full_match(age_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(age_text AS FLOAT))
                     AND abs(TRY_CAST(age_text AS FLOAT)) < 2147483648
                THEN trunc(TRY_CAST(age_text AS FLOAT))::INTEGER END AS age_int
    FROM keyed
)
SELECT user_id, location, age_int AS age,
       CASE WHEN age_int < 5 OR age_int > 100 THEN 1 ELSE 0 END AS age_anomaly,
       coalesce(lk.country, 'Unknown') AS country,
       {_LABEL.format(t="(CASE WHEN n >= 3 AND regexp_matches(first_part, '[0-9]') THEN second_part ELSE first_part END)")} AS city,
       {_LABEL.format(t="(CASE WHEN n >= 2 THEN pre_last_part END)")} AS region
FROM aged LEFT JOIN lk ON lk.k = aged.last_part
"""


READERS_BY_LOCATION_SQL = f"""
SELECT country, region, city, count(*) AS reader_rows, count(DISTINCT user_id) AS distinct_users
FROM ({STAGED_READERS_SQL}) GROUP BY 1, 2, 3
"""

READERS_PER_AGE_BAND_SQL = f"""
SELECT CASE WHEN age IS NULL THEN NULL WHEN age >= 0 AND age < 100 THEN 10 * floor(age / 10)
            ELSE -10 END::BIGINT AS age_bucket,
       count(*) AS reader_rows, sum(age_anomaly)::BIGINT AS anomalies
FROM ({STAGED_READERS_SQL}) GROUP BY 1
"""

UNMATCHED_COUNTRY_SPELLINGS_SQL = f"""
WITH lk AS (SELECT DISTINCT {_KEY.format(x="alias")} AS k FROM country_aliases),
last AS (
    SELECT user_id, {_KEY.format(x="p[len(p)]")} AS last_part
    FROM (SELECT user_id, regexp_split_to_array(location, ',{_WS}*') AS p FROM reader_records
          WHERE location IS NOT NULL)
)
SELECT last_part, count(*) AS reader_rows, count(DISTINCT user_id) AS distinct_users
FROM last WHERE last_part NOT IN (SELECT k FROM lk)
GROUP BY 1 ORDER BY reader_rows DESC, last_part COLLATE "C"
"""

DUPLICATE_READER_IDS_SQL = """
SELECT user_id, count(*) AS record_count,
       count(DISTINCT (location, age)) AS distinct_versions
FROM reader_records WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
"""

BUILD_COUNTRY_LOOKUP_SQL = f"""
SELECT DISTINCT {_KEY.format(x="alias")} AS raw_name, country AS clean_country FROM country_aliases
"""

READER_LOCATION_QUALITY_SQL = f"""
WITH lk AS (SELECT DISTINCT {_KEY.format(x="alias")} AS k FROM country_aliases),
parts AS (SELECT location, regexp_split_to_array(location, ',{_WS}*') AS p FROM reader_records),
keyed AS (
    SELECT location, CASE WHEN location IS NULL THEN NULL ELSE len(p) END AS parts,
           {_KEY.format(x="p[len(p)]")} AS last_part
    FROM parts
), c AS (
    SELECT parts,
           CASE WHEN location IS NULL THEN 'missing'
                WHEN last_part IN (SELECT k FROM lk) THEN 'matched'
                WHEN last_part = '' THEN 'empty'
                ELSE 'unmatched' END AS outcome
    FROM keyed
)
SELECT parts, outcome, count(*) AS reader_rows, count(*) / (SELECT count(*) FROM reader_records) AS share
FROM c GROUP BY 1, 2
"""
