"""Reports over rating records: distributions, per-book and per-reader summaries, joins to readers
and books, and data-quality checks.

Ratings are the largest table and are skewed: one bulk reader holds about a tenth of all rows, and
a few readers and one book are hot. Every report therefore aggregates ratings by their own key
first (partial aggregation runs before the shuffle, so a hot key leaves each map task as one row)
and joins the small per-key summaries to reader or book attributes that were reduced to one row
per key. No join here can multiply rating rows, and none ships a hot key's raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery import presets
from refinery.functions.buckets import range_bucket
from refinery.functions.isbn import is_valid_isbn, isbn_match_key, normalize_isbn
from refinery.functions.ratings import explicit_value, is_explicit
from refinery.operators.attributes import resolve_per_key
from refinery.operators.ranking import top_n, top_n_per_group
from refinery.plans.readers import STAGED_READERS_SQL
from refinery.plans.staging import RATING_COLUMNS, STAGED_BOOKS_SQL, staged_books_from, staged_readers_from
from refinery.sources.tables import read_table
from refinery.workspace import new_run_dir

SKETCH_RSD = 0.01
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240301


def _ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "rating_records").select(*RATING_COLUMNS)


def _rating_sums() -> list[Column]:
    """Partial sums per key: rows, explicit ratings and their total (for an exact mean later)."""
    return [
        F.count(F.lit(1)).alias("rating_count"),
        F.count(explicit_value()).alias("explicit_count"),
        F.sum(explicit_value()).alias("explicit_sum"),
    ]


def _finish_means(df: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Re-aggregate partial sums by keys and turn them into counts and an explicit mean."""
    agg = df.groupBy(*keys).agg(
        F.sum("rating_count").cast("bigint").alias("rating_count"),
        F.sum("explicit_count").cast("bigint").alias("explicit_count"),
        F.sum("explicit_sum").alias("explicit_sum"),
        *(extra or []),
    )
    return agg.withColumn(
        "mean_explicit",
        F.when(F.col("explicit_count") > 0, F.col("explicit_sum") / F.col("explicit_count")).cast("double"),
    ).drop("explicit_sum")


def _per_user(ratings: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = ["user_id"] + (extra_keys or [])
    return ratings.groupBy(*keys).agg(*_rating_sums())


def _reader_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per reader id: its country and age band when all its records agree."""
    staged = staged_readers_from(spark, sf_dir).withColumn(
        "age_bucket", range_bucket("age", presets.READER_AGE_BANDS)
    )
    return resolve_per_key(
        staged, "user_id", {"country": F.lit(presets.UNKNOWN_LABEL), "age_bucket": F.lit(None).cast("bigint")}
    )


def _book_decades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per ISBN: its publication decade when all its staged records agree."""
    staged = staged_books_from(spark, sf_dir).withColumn(
        "year_bucket", range_bucket("year", presets.BOOKS_DECADES)
    )
    return resolve_per_key(staged, "isbn", {"year_bucket": F.lit(None).cast("bigint")})


# ---------------------------------------------------------------------------------------------
# Distributions and summaries.


def rating_value_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per rating value (NULL and out-of-range values included) and their share of all rows."""
    counts = _ratings(spark, sf_dir).groupBy("book_rating").agg(F.count(F.lit(1)).alias("rating_count"))
    # One row per distinct rating value: the total over this small frame is a cheap window.
    total = F.sum("rating_count").over(Window.partitionBy())
    return counts.select("book_rating", "rating_count", (F.col("rating_count") / total).cast("double").alias("share"))


def book_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per ISBN as typed: all rows, explicit ratings, their mean and distinct raters. Raters are
    counted from (isbn, user_id) partial sums, so the bestselling book is spread over many tasks."""
    ratings = _ratings(spark, sf_dir).where(F.col("isbn").isNotNull())
    per_pair = ratings.groupBy("isbn", "user_id").agg(*_rating_sums())
    return _finish_means(per_pair, ["isbn"], [F.count("user_id").cast("bigint").alias("raters")]).select(
        "isbn", "rating_count", "explicit_count", "mean_explicit", "raters"
    )


def most_rated_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 ISBNs with the most rating rows (ties by ISBN), ranked from 1."""
    counts = (
        _ratings(spark, sf_dir)
        .where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )
    ranked = top_n(counts, [F.col("rating_count").desc(), F.col("isbn").asc()], 20)
    return ranked.select("rank", "isbn", "rating_count")


def top_rated_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 ISBNs with the highest mean explicit rating among those with at least 20 explicit
    ratings."""
    ratings = _ratings(spark, sf_dir).where(F.col("isbn").isNotNull() & is_explicit())
    agg = ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("explicit_count"), F.avg("book_rating").cast("double").alias("mean_explicit")
    )
    ranked = top_n(
        agg.where(F.col("explicit_count") >= 20),
        [F.col("mean_explicit").desc(), F.col("explicit_count").desc(), F.col("isbn").asc()],
        10,
    )
    return ranked.select("rank", "isbn", "explicit_count", "mean_explicit")


def reader_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per reader: rows, explicit ratings, their mean and distinct books. Distinct books are
    counted from (user_id, isbn) partial sums, so the bulk reader's rows spread over many tasks."""
    ratings = _ratings(spark, sf_dir).where(F.col("user_id").isNotNull())
    per_pair = _per_user(ratings, ["isbn"])
    return _finish_means(per_pair, ["user_id"], [F.count("isbn").cast("bigint").alias("distinct_books")]).select(
        "user_id", "rating_count", "explicit_count", "mean_explicit", "distinct_books"
    )


def ratings_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings per reader country. Ratings are summed per reader first, then joined to one country
    per reader (Unknown when the reader is missing or its records disagree)."""
    per_user = _per_user(_ratings(spark, sf_dir))
    joined = per_user.join(_reader_attributes(spark, sf_dir), "user_id", "left").withColumn(
        "country", F.coalesce(F.col("country"), F.lit(presets.UNKNOWN_LABEL))
    )
    return _finish_means(joined, ["country"], [F.count("user_id").cast("bigint").alias("raters")]).select(
        "country", "rating_count", "explicit_count", "mean_explicit", "raters"
    )


def ratings_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings per reader age band (NULL when the age is unknown or the reader's records disagree)."""
    per_user = _per_user(_ratings(spark, sf_dir))
    joined = per_user.join(_reader_attributes(spark, sf_dir), "user_id", "left")
    return _finish_means(joined, ["age_bucket"]).select(
        "age_bucket", "rating_count", "explicit_count", "mean_explicit"
    )


def ratings_by_publication_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings per publication decade of the rated book (NULL when the book is missing or its
    records disagree). Ratings are summed per ISBN before the join."""
    per_isbn = _ratings(spark, sf_dir).groupBy("isbn").agg(*_rating_sums())
    joined = per_isbn.join(_book_decades(spark, sf_dir), "isbn", "left")
    return _finish_means(joined, ["year_bucket"]).select(
        "year_bucket", "rating_count", "explicit_count", "mean_explicit"
    )


def ratings_country_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating rows by (country, rating value), with per-country subtotals and a grand total."""
    per_user = (
        _ratings(spark, sf_dir).groupBy("user_id", "book_rating").agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_user.join(_reader_attributes(spark, sf_dir).select("user_id", "country"), "user_id", "left")
    joined = joined.withColumn("country", F.coalesce(F.col("country"), F.lit(presets.UNKNOWN_LABEL)))
    rolled = joined.rollup("country", "book_rating").agg(
        F.sum("n").cast("bigint").alias("rating_count"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "country_rating").when(F.col("gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country", "book_rating", "rating_count")


def top_books_per_publisher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each publisher's three most rated ISBNs. Rating counts are summed per ISBN, joined to the
    distinct (publisher, ISBN) pairs, and the per-publisher top three is taken with a window whose
    rank filter Spark applies partially before the shuffle, so a large publisher stays spread."""
    pairs = (
        staged_books_from(spark, sf_dir)
        .where(F.col("publisher").isNotNull() & F.col("isbn").isNotNull())
        .select("publisher", "isbn")
        .distinct()
    )
    counts = (
        _ratings(spark, sf_dir)
        .where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )
    joined = pairs.join(counts, "isbn")
    ranked = top_n_per_group(joined, ["publisher"], [F.col("rating_count").desc(), F.col("isbn").asc()], 3)
    return ranked.select("publisher", F.col("rank").cast("int").alias("rank"), "isbn", "rating_count")


# ---------------------------------------------------------------------------------------------
# Data quality.


def orphan_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating rows whose book or reader has no record, with the reason. Book and reader keys are
    made distinct first, so duplicates never multiply rows."""
    ratings = _ratings(spark, sf_dir)
    books = read_table(spark, sf_dir, "book_records").where(F.col("isbn").isNotNull()).select(
        F.col("isbn").alias("b_isbn")
    ).distinct()
    readers = read_table(spark, sf_dir, "reader_records").where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("r_user")
    ).distinct()
    marked = ratings.join(books, ratings["isbn"] == books["b_isbn"], "left").join(
        readers, ratings["user_id"] == readers["r_user"], "left"
    )
    has_book, has_reader = F.col("b_isbn").isNotNull(), F.col("r_user").isNotNull()
    reason = (
        F.when(~has_book & ~has_reader, "neither").when(~has_book, "no_book").when(~has_reader, "no_reader")
    )
    return marked.select(*RATING_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def books_never_rated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Book ISBNs that no rating mentions, with their record counts."""
    books = (
        read_table(spark, sf_dir, "book_records")
        .where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("book_rows"))
    )
    rated = _ratings(spark, sf_dir).where(F.col("isbn").isNotNull()).select("isbn").distinct()
    return books.join(rated, "isbn", "left_anti")


def readers_without_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reader ids that no rating carries, with their record counts."""
    readers = (
        read_table(spark, sf_dir, "reader_records")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("reader_rows"))
    )
    rated = _ratings(spark, sf_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return readers.join(rated, "user_id", "left_anti")


def exact_duplicate_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating rows exported more than once (NULL equal to NULL), with their copy counts."""
    return (
        _ratings(spark, sf_dir)
        .groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reader and ISBN pairs rated with more than one distinct value."""
    ratings = _ratings(spark, sf_dir).where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull())
    per_value = ratings.groupBy("user_id", "isbn", "book_rating").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("user_id", "isbn")
        .agg(
            F.count("book_rating").cast("bigint").alias("distinct_values"),
            F.min("book_rating").alias("min_rating"),
            F.max("book_rating").alias("max_rating"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def isbn_validity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct raw ISBN spelling in ratings or books: its normalised form, whether that is a
    valid ISBN-10 or ISBN-13, and which tables use the raw spelling."""
    rated = _ratings(spark, sf_dir).where(F.col("isbn").isNotNull()).select(
        "isbn", F.lit(False).alias("in_books"), F.lit(True).alias("in_ratings")
    )
    booked = read_table(spark, sf_dir, "book_records").where(F.col("isbn").isNotNull()).select(
        "isbn", F.lit(True).alias("in_books"), F.lit(False).alias("in_ratings")
    )
    spellings = rated.unionByName(booked).groupBy("isbn").agg(
        F.max("in_books").alias("in_books"), F.max("in_ratings").alias("in_ratings")
    )
    norm = normalize_isbn("isbn")
    return spellings.select(
        F.col("isbn").alias("raw_isbn"),
        norm.alias("normalized"),
        is_valid_isbn(norm).alias("is_valid"),
        "in_books",
        "in_ratings",
    )


def isbn_spelling_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating ISBN strings that match no book record exactly but match one once spelling is
    normalised (spaces, hyphens, quotes, lower-case x) and a valid ISBN-10 is read as its ISBN-13:
    each with the book ISBN it matches and its rating rows. These orphans are recoverable."""
    book_isbns = read_table(spark, sf_dir, "book_records").where(F.col("isbn").isNotNull()).select("isbn").distinct()
    rated = (
        _ratings(spark, sf_dir)
        .where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("rating_rows"))
        .join(book_isbns, "isbn", "left_anti")
    )
    keyed_books = book_isbns.select(F.col("isbn").alias("book_isbn"), isbn_match_key("isbn").alias("key"))
    return (
        rated.select(F.col("isbn").alias("raw_isbn"), isbn_match_key("isbn").alias("key"), "rating_rows")
        .join(keyed_books, "key")
        .select("raw_isbn", "book_isbn", F.col("rating_rows").cast("bigint").alias("rating_rows"))
    )


def rating_reject_reason() -> Column:
    """Why a rating row may not be loaded, first match wins; NULL means accepted."""
    isbn_blank = F.col("isbn").isNull() | (F.trim(F.col("isbn"), F.lit(" \t\n\r\x0b\f")) == "")
    r = F.col("book_rating")
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(isbn_blank, "null_isbn")
        .when(r.isNull(), "null_rating")
        .when((r < presets.RATING_LOW) | (r > presets.RATING_HIGH), "out_of_range")
    )


def split_valid_ratings(ratings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted ratings and rejected ones (with their reason) to subfolders of a fresh folder in
    one pass, and return the two as separate tables."""
    checked = ratings.withColumn("reason", rating_reject_reason())
    lane = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    laned = checked.withColumn("lane", lane)
    laned.write.partitionBy("lane").parquet(folder)
    written = ratings.sparkSession.read.schema(laned.schema).parquet(folder)
    accepted, quarantined = (written.where(F.col("lane") == name).drop("lane") for name in ("accepted", "quarantined"))
    return accepted.drop("reason"), quarantined


def validate_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split raw ratings into an accepted table and a quarantine table, and return the rows of both;
    accepted rows have no reason."""
    accepted, quarantined = split_valid_ratings(_ratings(spark, sf_dir), new_run_dir(spark, "validate_ratings") + "/ratings")
    return accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)


# ---------------------------------------------------------------------------------------------
# Sketches and samples.


def approx_distinct_isbns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct ISBN strings in one pass with a mergeable HyperLogLog++ sketch."""
    return _ratings(spark, sf_dir).agg(F.approx_count_distinct("isbn", SKETCH_RSD).cast("bigint").alias("distinct_isbns"))


def heavy_hitter_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ISBNs holding at least one percent of all rating rows. Counts are exact per-ISBN partial
    aggregates (hash aggregation spills, so memory per task stays bounded); the row total is
    counted first and becomes a literal threshold."""
    ratings = _ratings(spark, sf_dir)
    threshold = ratings.count() * HEAVY_HITTER_SHARE
    counts = ratings.where(F.col("isbn").isNotNull()).groupBy("isbn").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(threshold))


def sample_ratings(spark: SparkSession, sf_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of rating rows: each row is kept by a hash of its place
    in its file, so the sample does not depend on how the files are split into tasks."""
    ratings = read_table(spark, sf_dir, "rating_records")
    place = F.xxhash64(F.lit(seed), F.element_at(F.split("_metadata.file_path", "/"), -1), "_metadata.row_index")
    return ratings.where(F.pmod(place, F.lit(1_000_000)) < SAMPLE_FRACTION * 1_000_000).select(*RATING_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the raw tables, used by tests to check the plans above.

_EXPLICIT = "CASE WHEN book_rating BETWEEN 1 AND 10 THEN book_rating END"

RATING_VALUE_DISTRIBUTION_SQL = """
SELECT book_rating, count(*) AS rating_count,
       count(*) / (SELECT count(*) FROM rating_records) AS share
FROM rating_records GROUP BY book_rating
"""

BOOK_RATING_SUMMARY_SQL = f"""
SELECT isbn, count(*) AS rating_count, count({_EXPLICIT}) AS explicit_count,
       avg({_EXPLICIT}) AS mean_explicit, count(DISTINCT user_id) AS raters
FROM rating_records WHERE isbn IS NOT NULL GROUP BY isbn
"""

MOST_RATED_BOOKS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, isbn COLLATE "C")::INTEGER AS rank, isbn, count(*) AS rating_count
FROM rating_records WHERE isbn IS NOT NULL GROUP BY isbn
ORDER BY rank LIMIT 20
"""

TOP_RATED_BOOKS_SQL = """
SELECT row_number() OVER (ORDER BY avg(book_rating) DESC, count(*) DESC, isbn COLLATE "C")::INTEGER AS rank,
       isbn, count(*) AS explicit_count, avg(book_rating) AS mean_explicit
FROM rating_records WHERE isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10
GROUP BY isbn HAVING count(*) >= 20 ORDER BY rank LIMIT 10
"""

READER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS rating_count, count({_EXPLICIT}) AS explicit_count,
       avg({_EXPLICIT}) AS mean_explicit, count(DISTINCT isbn) AS distinct_books
FROM rating_records WHERE user_id IS NOT NULL GROUP BY user_id
"""

_READER_ATTRS_SQL = f"""
SELECT user_id,
       CASE WHEN min(country) = max(country) THEN min(country) ELSE 'Unknown' END AS country,
       CASE WHEN min(b) = max(b) AND count(*) = count(b) THEN min(b) END AS age_bucket
FROM (SELECT *, CASE WHEN age IS NULL THEN NULL WHEN age >= 0 AND age < 100 THEN 10 * floor(age / 10)
                     ELSE -10 END::BIGINT AS b
      FROM ({STAGED_READERS_SQL}))
WHERE user_id IS NOT NULL GROUP BY user_id
"""

RATINGS_BY_COUNTRY_SQL = f"""
SELECT coalesce(a.country, 'Unknown') AS country, count(*) AS rating_count,
       count({_EXPLICIT}) AS explicit_count, avg({_EXPLICIT}) AS mean_explicit,
       count(DISTINCT r.user_id) AS raters
FROM rating_records r LEFT JOIN ({_READER_ATTRS_SQL}) a ON a.user_id = r.user_id
GROUP BY 1
"""

RATINGS_BY_AGE_BAND_SQL = f"""
SELECT a.age_bucket, count(*) AS rating_count,
       count({_EXPLICIT}) AS explicit_count, avg({_EXPLICIT}) AS mean_explicit
FROM rating_records r LEFT JOIN ({_READER_ATTRS_SQL}) a ON a.user_id = r.user_id
GROUP BY 1
"""

RATINGS_BY_PUBLICATION_DECADE_SQL = f"""
WITH b AS (
    SELECT isbn, CASE WHEN min(yb) = max(yb) AND count(*) = count(yb) THEN min(yb) END AS year_bucket
    FROM (SELECT isbn, CASE WHEN year IS NULL THEN NULL WHEN year >= 1800 AND year < 2030
                            THEN 1800 + 10 * floor((year - 1800) / 10) ELSE 1790 END::BIGINT AS yb
          FROM ({STAGED_BOOKS_SQL}))
    WHERE isbn IS NOT NULL GROUP BY isbn
)
SELECT b.year_bucket, count(*) AS rating_count,
       count({_EXPLICIT}) AS explicit_count, avg({_EXPLICIT}) AS mean_explicit
FROM rating_records r LEFT JOIN b ON b.isbn = r.isbn
GROUP BY 1
"""

RATINGS_COUNTRY_ROLLUP_SQL = f"""
WITH j AS (
    SELECT coalesce(a.country, 'Unknown') AS country, r.book_rating
    FROM rating_records r LEFT JOIN ({_READER_ATTRS_SQL}) a ON a.user_id = r.user_id
)
SELECT 'country_rating' AS level, country, book_rating, count(*) AS rating_count FROM j GROUP BY 2, 3
UNION ALL
SELECT 'country', country, NULL, count(*) FROM j GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM j
"""

TOP_BOOKS_PER_PUBLISHER_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT publisher, isbn FROM ({STAGED_BOOKS_SQL})
    WHERE publisher IS NOT NULL AND isbn IS NOT NULL
), counts AS (
    SELECT isbn, count(*) AS rating_count FROM rating_records WHERE isbn IS NOT NULL GROUP BY isbn
), ranked AS (
    SELECT publisher, isbn, rating_count,
           row_number() OVER (PARTITION BY publisher ORDER BY rating_count DESC, isbn COLLATE "C") AS rank
    FROM pairs JOIN counts USING (isbn)
)
SELECT publisher, rank::INTEGER AS rank, isbn, rating_count FROM ranked WHERE rank <= 3
"""

ORPHAN_RATINGS_SQL = """
SELECT user_id, isbn, book_rating,
       CASE WHEN NOT hb AND NOT hr THEN 'neither' WHEN NOT hb THEN 'no_book' ELSE 'no_reader' END AS reason
FROM (
    SELECT r.*,
           r.isbn IN (SELECT isbn FROM book_records WHERE isbn IS NOT NULL) IS TRUE AS hb,
           r.user_id IN (SELECT user_id FROM reader_records WHERE user_id IS NOT NULL) IS TRUE AS hr
    FROM rating_records r
) WHERE NOT hb OR NOT hr
"""

BOOKS_NEVER_RATED_SQL = """
SELECT isbn, count(*) AS book_rows FROM book_records
WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM rating_records WHERE isbn IS NOT NULL)
GROUP BY isbn
"""

READERS_WITHOUT_RATINGS_SQL = """
SELECT user_id, count(*) AS reader_rows FROM reader_records
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM rating_records WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

EXACT_DUPLICATE_RATINGS_SQL = """
SELECT user_id, isbn, book_rating, count(*) AS copies FROM rating_records
GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_RATINGS_SQL = """
SELECT user_id, isbn, count(DISTINCT book_rating) AS distinct_values,
       min(book_rating) AS min_rating, max(book_rating) AS max_rating, count(*) AS rows
FROM rating_records WHERE user_id IS NOT NULL AND isbn IS NOT NULL
GROUP BY user_id, isbn HAVING count(DISTINCT book_rating) >= 2
"""

NORMAL_ISBN_SQL = "replace(translate(isbn, ' -''\"', ''), 'x', 'X')"

ISBN_VALIDITY_REPORT_SQL = f"""
WITH s AS (
    SELECT isbn, bool_or(b) AS in_books, bool_or(r) AS in_ratings FROM (
        SELECT isbn, false AS b, true AS r FROM rating_records WHERE isbn IS NOT NULL
        UNION ALL
        SELECT isbn, true, false FROM book_records WHERE isbn IS NOT NULL)
    GROUP BY isbn
), n AS (SELECT isbn, in_books, in_ratings, {NORMAL_ISBN_SQL} AS normalized FROM s)
SELECT isbn AS raw_isbn, normalized,
       CASE WHEN regexp_full_match(normalized, '[0-9]{{9}}[0-9X]') THEN
                 list_sum(list_transform(range(1, 11), lambda i:
                     (CASE WHEN normalized[i] = 'X' THEN 10 ELSE normalized[i]::INTEGER END) * (11 - i))) % 11 = 0
            WHEN regexp_full_match(normalized, '[0-9]{{13}}') THEN
                 list_sum(list_transform(range(1, 14), lambda i:
                     normalized[i]::INTEGER * (CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END))) % 10 = 0
            ELSE false END AS is_valid,
       in_books, in_ratings
FROM n
"""

VALIDATE_RATINGS_SQL = """
SELECT user_id, isbn, book_rating,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN isbn IS NULL OR trim(isbn, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 'null_isbn'
            WHEN book_rating IS NULL THEN 'null_rating'
            WHEN book_rating < 0 OR book_rating > 10 THEN 'out_of_range' END AS reason
FROM rating_records
"""

ISBN_KEY_SQL = f"""CASE WHEN regexp_full_match(n, '[0-9]{{9}}[0-9X]') AND list_sum(list_transform(range(1, 11), lambda i:
                   (CASE WHEN n[i] = 'X' THEN 10 ELSE n[i]::INTEGER END) * (11 - i))) % 11 = 0
             THEN '978' || n[1:9] || ((10 - list_sum(list_transform(range(1, 13), lambda i:
                   ('978' || n[1:9])[i]::INTEGER * (CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END))) % 10) % 10)::VARCHAR
             ELSE n END"""

ISBN_SPELLING_MATCHES_SQL = f"""
WITH b AS (SELECT DISTINCT isbn FROM book_records WHERE isbn IS NOT NULL),
r AS (
    SELECT isbn, count(*) AS rating_rows FROM rating_records
    WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM b) GROUP BY isbn
),
rk AS (SELECT isbn AS raw_isbn, rating_rows, {ISBN_KEY_SQL} AS key FROM (SELECT *, {NORMAL_ISBN_SQL} AS n FROM r)),
bk AS (SELECT isbn AS book_isbn, {ISBN_KEY_SQL} AS key FROM (SELECT *, {NORMAL_ISBN_SQL} AS n FROM b))
SELECT raw_isbn, book_isbn, rating_rows FROM rk JOIN bk USING (key)
"""

HEAVY_HITTER_BOOKS_SQL = """
SELECT isbn, count(*) AS est_count FROM rating_records WHERE isbn IS NOT NULL GROUP BY isbn
HAVING count(*) >= 0.01 * (SELECT count(*) FROM rating_records)
"""
