"""Batch reports over the rating change messages, and the batch merge of all changes into the
rating records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery import presets
from refinery.operators.changes import (
    HOUR_MICROS,
    MICROS_PER_SECOND,
    apply_changes,
    change_order,
    epoch_day,
    last_change_per_pair,
    one_per_event,
    rating_versions,
    sessionize,
    valid_changes,
)
from refinery.plans.staging import RATING_COLUMNS
from refinery.operators.layout import overwrite_table
from refinery.sources.tables import read_table
from refinery.workspace import new_run_dir

SESSION_GAP_SECONDS = 30 * 60
RATINGS_TABLE = "ratings_current"


def _updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    cols = [f.name for f in presets.RATING_UPDATES_SCHEMA.fields]
    return read_table(spark, sf_dir, "rating_updates").select(*cols)


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid change events, one row per event_id."""
    return valid_changes(one_per_event(_updates(spark, sf_dir)))


def late_rating_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change messages (valid or not, one per event) that arrived more than an hour after the
    reader acted, with the delay in whole seconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        one_per_event(_updates(spark, sf_dir))
        .where(delay > HOUR_MICROS)
        .select(
            "event_id", "user_id", "isbn", "event_time", "received_at",
            F.floor(delay / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("delay_seconds"),
        )
    )


def daily_active_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day: distinct readers with a valid rate event, and valid events. Distinct readers
    are counted from (day, user_id) partial sums so a hot reader stays spread."""
    events = _events(spark, sf_dir).select(epoch_day("event_time").alias("day"), "user_id", "action")
    per_user = events.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("action") == "rate").alias("rated")
    )
    return per_user.groupBy("day").agg(
        F.count_if(F.col("rated")).cast("bigint").alias("active_raters"),
        F.sum("n").cast("bigint").alias("changes"),
    )


def reader_change_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each reader's valid changes split into sessions at gaps of more than 30 minutes."""
    return sessionize(_events(spark, sf_dir), "user_id", "event_time", SESSION_GAP_SECONDS)


def rating_change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (user_id, isbn): valid changes, first and last rating (NULL for a remove), and whether
    the last change removed the rating."""
    ev = F.struct("action", "book_rating")
    agg = _events(spark, sf_dir).groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min_by(ev, change_order()).alias("first"),
        F.max_by(ev, change_order()).alias("last"),
    )

    def rating(c: str):
        return F.when(F.col(f"{c}.action") == "rate", F.col(f"{c}.book_rating"))

    return agg.select(
        "user_id", "isbn", F.col("changes").cast("bigint").alias("changes"),
        rating("first").alias("first_rating"), rating("last").alias("last_rating"),
        (F.col("last.action") == "remove").alias("removed"),
    )


def rating_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each rating with the time span it was valid, to read ratings as of any moment.

    Late and repeated messages take their place by event time, so the order of arrival does not matter."""
    return rating_versions(valid_changes(_updates(spark, sf_dir)))


def reader_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What share of the readers who first rated in a week still rate in each week after it.

    Weeks start on Monday, UTC. Each cohort has a row for every week up to the last in which anyone rated."""
    rated = _events(spark, sf_dir).where("action = 'rate'")
    weeks = rated.select("user_id", F.trunc(epoch_day("event_time"), "week").alias("week"))
    readers = weeks.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    active = readers.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per pair of weeks at most.
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = counted.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct(later, "active"))).alias("active"), F.max("week").alias("last")
    )
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    ahead = F.sequence(F.lit(0), (F.datediff(F.col("last"), "cohort_week") / 7).cast("int"))
    grid = cohorts.withColumn("last", last).select("cohort_week", "active", F.explode(ahead).alias("weeks_later"))
    found = F.coalesce(F.try_element_at("active", F.col("weeks_later")), F.lit(0))
    readers_of_cohort = F.try_element_at("active", F.lit(0))
    return grid.select(
        "cohort_week", "weeks_later", readers_of_cohort.alias("readers"), found.alias("active"), (found / readers_of_cohort).alias("share")
    )


def merge_changes_into_table(spark: SparkSession, table: str, changes: DataFrame, root: str) -> None:
    """Merge the last valid change of every pair into a rating table.

    The merged rows are written to a new folder below root, and the table is pointed to it in one last
    step, so a merge that stops halfway leaves the table as it was. Rerunning with the same changes
    gives the same rows. Works for any table with a location of its own."""
    merged = apply_changes(spark.table(table), last_change_per_pair(valid_changes(one_per_event(changes))))
    overwrite_table(spark, merged, table, root)


def merge_rating_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy rating_records into a ratings table, merge all rating changes into it in one batch,
    and return the merged table."""
    run = new_run_dir(spark, "merge_rating_changes")
    overwrite_table(spark, read_table(spark, sf_dir, "rating_records").select(*RATING_COLUMNS), RATINGS_TABLE, run)
    merge_changes_into_table(spark, RATINGS_TABLE, _updates(spark, sf_dir), run)
    return spark.table(RATINGS_TABLE)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the raw tables, used by tests to check the plans above.

_EVENTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS k FROM rating_updates)
WHERE k = 1
"""
_VALID_SQL = f"""
SELECT * FROM ({_EVENTS_SQL})
WHERE (action = 'rate' AND book_rating BETWEEN 0 AND 10) OR action = 'remove'
"""
_RANKED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY user_id, isbn ORDER BY event_time DESC, event_id DESC) AS last_k,
          row_number() OVER (PARTITION BY user_id, isbn ORDER BY event_time, event_id) AS first_k,
          count(*) OVER (PARTITION BY user_id, isbn) AS changes
FROM ({_VALID_SQL})
"""

LATE_RATING_CHANGES_SQL = f"""
SELECT event_id, user_id, isbn, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS delay_seconds
FROM ({_EVENTS_SQL}) WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000
"""

DAILY_ACTIVE_RATERS_SQL = f"""
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day,
       count(DISTINCT user_id) FILTER (WHERE action = 'rate') AS active_raters, count(*) AS changes
FROM ({_VALID_SQL}) GROUP BY 1
"""

READER_CHANGE_SESSIONS_SQL = f"""
WITH e AS (
    SELECT user_id, event_time,
           CASE WHEN lag(event_time) OVER w IS NULL
                  OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
    FROM ({_VALID_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), s AS (
    SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM e
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM s GROUP BY user_id, sid
"""

RATING_CHANGE_SUMMARY_SQL = f"""
SELECT user_id, isbn, max(changes) AS changes,
       max(CASE WHEN first_k = 1 AND action = 'rate' THEN book_rating END) AS first_rating,
       max(CASE WHEN last_k = 1 AND action = 'rate' THEN book_rating END) AS last_rating,
       bool_or(last_k = 1 AND action = 'remove') AS removed
FROM ({_RANKED_SQL}) GROUP BY user_id, isbn
"""

MERGE_RATING_CHANGES_SQL = f"""
WITH last AS (SELECT * FROM ({_RANKED_SQL}) WHERE last_k = 1)
SELECT r.user_id, r.isbn, r.book_rating FROM rating_records r
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.user_id = r.user_id AND l.isbn = r.isbn)
UNION ALL
SELECT user_id, isbn, book_rating FROM last WHERE action = 'rate'
"""

RATING_HISTORY_SQL = f"""
WITH e AS (
    SELECT user_id, isbn, event_time, CASE WHEN action = 'rate' THEN book_rating END AS value FROM ({_VALID_SQL})
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn, event_time ORDER BY event_id DESC) = 1
), turns AS (
    SELECT * FROM e QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY user_id, isbn ORDER BY event_time)
), spans AS (
    SELECT *, lead(event_time) OVER (PARTITION BY user_id, isbn ORDER BY event_time) AS valid_to FROM turns
)
SELECT user_id, isbn, value AS book_rating, event_time AS valid_from, valid_to FROM spans WHERE value IS NOT NULL
"""

READER_RETENTION_SQL = f"""
WITH e AS (
    SELECT DISTINCT user_id, date_trunc('week', (event_time AT TIME ZONE 'UTC')::DATE)::DATE AS week
    FROM ({_VALID_SQL}) WHERE action = 'rate'
), c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM e),
s AS (SELECT cohort_week, count(DISTINCT user_id) AS readers FROM c GROUP BY 1),
g AS (
    SELECT cohort_week, readers, unnest(range(0, ((SELECT max(week) FROM e) - cohort_week) // 7 + 1))::INTEGER AS weeks_later FROM s
)
SELECT g.cohort_week, weeks_later, readers, count(c.user_id) AS active, count(c.user_id) / readers AS share
FROM g LEFT JOIN c ON c.cohort_week = g.cohort_week AND c.week = g.cohort_week + 7 * weeks_later
GROUP BY g.cohort_week, weeks_later, readers
"""
