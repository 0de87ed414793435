"""Read-only jobs over the raw feeds: cleaning steps, marks, profiles and audits.

Each ``*_job(spark, data_dir, ...)`` returns a lazy DataFrame. Where a job's
result can be stated in SQL, the DuckDB statement beside it (``*_SQL``, over
views named like the feed tables) computes the same rows and is what the
tests compare against.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tierload.functions.text import cast_zip_text, str_strip, str_title, str_upper
from tierload.functions.time import (
    epoch_to_timestamp,
    month_bounds,
    month_key,
    naive_to_utc,
    parse_release_date,
    utc_to_naive,
    week_start,
)
from tierload.operators.aggregates import distinct_months, group_by_month
from tierload.operators.clean import distinct_rows, drop_null_required, normalized_names
from tierload.operators.filters import filter_cutoff, filter_initial_window, filter_interval
from tierload.operators.quality import (
    constraint_violations,
    profile_nulls,
    source_freshness,
    validate_columns,
)
from tierload.operators.watermark import latest_mark, latest_marks, watermark_filter
from tierload.plans.silver import (
    clean_movies,
    clean_ratings,
    clean_users,
    read_feed,
    typed_ratings,
)
from tierload.session import use_utc
from tierload.sources.files import read_table
from tierload.specs import (
    DROP_COLUMN,
    LOAD_LOG_TABLE,
    PIPELINE_START,
    RATING_COLUMNS,
    RATING_KEY,
    RATING_REQUIRED,
    REQUIRED_COLUMNS,
    SOURCE_FILES_TABLE,
    UNDERSCORE_DATASETS,
    UTC,
    as_utc,
)

# The standard weekly run the packaged jobs use unless told otherwise: the drop of Sunday
# 1998-04-05, covering [1998-03-29, 1998-04-05).
RUN_DATE = date(1998, 4, 5)
PREVIOUS_RUN_DATE = date(1998, 3, 29)

# DuckDB: epoch seconds to a naive UTC timestamp, Unicode edge white space, title-casing.
_TS = "make_timestamp(CAST({c} AS BIGINT) * 1000000)"
_WS = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"
_CLEAN_RATINGS = """
    SELECT DISTINCT user_id, item_id, rating, timestamp FROM rating_feed
"""


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, data_dir, "ratings")


# ---------------------------------------------------------------- row cleaning


DISTINCT_RATING_ROWS_SQL = "SELECT DISTINCT user_id, item_id, rating, timestamp FROM rating_feed"


def distinct_rating_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows equal in every source column collapse to one (drop ignored; nulls equal)."""
    return distinct_rows(_ratings(spark, data_dir), RATING_COLUMNS)


RATINGS_WITH_REQUIRED_SQL = f"""
SELECT drop_date, user_id, item_id, rating, {_TS.format(c='timestamp')} AS timestamp
FROM rating_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
"""


def ratings_with_required_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that carry user, movie and rating; the timestamp may be missing; repeats stay."""
    return drop_null_required(typed_ratings(_ratings(spark, data_dir)), RATING_REQUIRED)


INITIAL_WINDOW_RATINGS_SQL = f"""
SELECT drop_date, user_id, item_id, rating, {_TS.format(c='timestamp')} AS timestamp
FROM rating_feed WHERE {_TS.format(c='timestamp')} <= TIMESTAMP '1997-09-28 00:00:00'
"""


def initial_window_ratings_job(spark: SparkSession, data_dir: str, pipeline_start: datetime = PIPELINE_START) -> DataFrame:
    """Rating rows of every drop inside the initial window (at or before pipeline start)."""
    return filter_initial_window(typed_ratings(_ratings(spark, data_dir)), "timestamp", pipeline_start)


INTERVAL_RATINGS_SQL = f"""
SELECT drop_date, user_id, item_id, rating, {_TS.format(c='timestamp')} AS timestamp
FROM rating_feed WHERE {_TS.format(c='timestamp')} >= TIMESTAMP '1998-03-29 00:00:00'
  AND {_TS.format(c='timestamp')} < TIMESTAMP '1998-04-05 00:00:00'
"""


def interval_ratings_job(
    spark: SparkSession, data_dir: str, start: date = PREVIOUS_RUN_DATE, end: date = RUN_DATE
) -> DataFrame:
    """Rating rows of every drop inside the half-open weekly interval ``[start, end)``."""
    return filter_interval(typed_ratings(_ratings(spark, data_dir)), "timestamp", start, end)


RELEASED_BY_CUTOFF_SQL = """
SELECT drop_date, item_id, release_date FROM (
  SELECT drop_date, item_id, CASE
    WHEN regexp_full_match(release_date, '\\d{1,2}-[A-Za-z]{3}-\\d{4}') THEN CAST(try_strptime(lower(release_date), '%d-%b-%Y') AS TIMESTAMP)
    WHEN regexp_full_match(release_date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS TIMESTAMP)
    END AS release_date
  FROM movie_feed)
WHERE release_date <= TIMESTAMP '1997-09-28'
"""


def released_by_cutoff_job(
    spark: SparkSession, data_dir: str, run_date: date = date(2000, 6, 4), pipeline_start: datetime = PIPELINE_START
) -> DataFrame:
    """Movie rows released on or before ``min(run date, pipeline start)``; undated rows drop."""
    use_utc(spark)
    feed = read_feed(spark, data_dir, "movies")
    parsed = feed.select(DROP_COLUMN, "item_id", parse_release_date("release_date").alias("release_date"))
    return filter_cutoff(parsed, "release_date", run_date, pipeline_start)


# ---------------------------------------------------------------- scalar functions


STRIPPED_TITLES_SQL = f"""
SELECT drop_date, item_id, regexp_replace(movie_title, {_WS}, '', 'g') AS title
FROM movie_feed WHERE movie_title IS NOT NULL
"""


def stripped_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie titles without leading and trailing white space of any kind."""
    feed = read_feed(spark, data_dir, "movies").where(F.col("movie_title").isNotNull())
    return feed.select(DROP_COLUMN, "item_id", str_strip("movie_title").alias("title"))


GENDER_CODES_SQL = f"""
SELECT raw, upper(regexp_replace(raw, {_WS}, '', 'g')) AS gender
FROM (SELECT DISTINCT gender AS raw FROM user_feed WHERE gender IS NOT NULL)
"""


def gender_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct gender text with its stripped, upper-cased code."""
    raw = read_feed(spark, data_dir, "users").where(F.col("gender").isNotNull()).select(F.col("gender").alias("raw")).distinct()
    return raw.select("raw", str_upper("raw").alias("gender"))


GENRE_TITLES_SQL = f"""
SELECT raw, array_to_string(list_transform(
         regexp_extract_all(regexp_replace(raw, {_WS}, '', 'g'), '(\\pL+|\\PL+)'),
         lambda x: CASE WHEN regexp_matches(x, '^\\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS genre
FROM (SELECT DISTINCT primary_genre AS raw FROM movie_feed WHERE primary_genre IS NOT NULL)
"""


def genre_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct genre text, title-cased after every non-letter (``sci-fi`` to ``Sci-Fi``)."""
    feed = read_feed(spark, data_dir, "movies").where(F.col("primary_genre").isNotNull())
    raw = feed.select(F.col("primary_genre").alias("raw")).distinct()
    return raw.select("raw", str_title("raw").alias("genre"))


ZIP_TEXT_SQL = f"""
SELECT raw, CASE WHEN raw IS NULL OR raw IN ('NaN','NA','N/A','null','None','') THEN NULL
                 ELSE regexp_replace(raw, {_WS}, '', 'g') END AS zip
FROM (SELECT DISTINCT zip_code AS raw FROM user_feed)
"""


def zip_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct zip code with its stripped text form; null tokens give null."""
    raw = read_feed(spark, data_dir, "users").select(F.col("zip_code").alias("raw")).distinct()
    return raw.select("raw", cast_zip_text("raw").alias("zip"))


RELEASE_DATES_SQL = """
SELECT raw, CASE
  WHEN regexp_full_match(raw, '\\d{1,2}-[A-Za-z]{3}-\\d{4}') THEN
       CAST(try_strptime(lower(raw), '%d-%b-%Y') AS TIMESTAMP)
  WHEN regexp_full_match(raw, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(raw, '%Y-%m-%d') AS TIMESTAMP)
  END AS release_date
FROM (SELECT DISTINCT release_date AS raw FROM movie_feed WHERE release_date IS NOT NULL)
"""


def release_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct release-date text with its parsed midnight-UTC timestamp or null."""
    use_utc(spark)
    feed = read_feed(spark, data_dir, "movies").where(F.col("release_date").isNotNull())
    raw = feed.select(F.col("release_date").alias("raw")).distinct()
    return raw.select("raw", parse_release_date("raw").alias("release_date"))


EVENT_TIMES_SQL = f"""
SELECT epoch, {_TS.format(c='epoch')} AS event_time
FROM (SELECT DISTINCT timestamp AS epoch FROM rating_feed WHERE timestamp IS NOT NULL)
"""


def event_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct epoch value with its UTC instant."""
    raw = _ratings(spark, data_dir).where(F.col("timestamp").isNotNull()).select(F.col("timestamp").alias("epoch")).distinct()
    return raw.select("epoch", epoch_to_timestamp("epoch").alias("event_time"))


LOG_TIMES_SQL = """
SELECT local, local AS utc, local AS back FROM (SELECT DISTINCT processing_time AS local FROM load_log)
"""


def log_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct naive load time, read as UTC and made naive again, unchanged in wall clock."""
    use_utc(spark)
    log = read_table(spark, data_dir, LOAD_LOG_TABLE)
    local = log.select(F.col("processing_time").cast("timestamp_ntz").alias("local")).distinct()
    return local.select("local", naive_to_utc("local").alias("utc")).withColumn("back", utc_to_naive("utc"))


MONTH_BOUNDS_SQL = f"""
SELECT strftime(m, '%Y-%m') AS month, CAST(m AS DATE) AS month_start,
       CAST(m + INTERVAL 1 MONTH AS DATE) AS next_start,
       'ratings_' || strftime(m, '%Y') || '_' || strftime(m, '%m') AS partition_name
FROM (SELECT DISTINCT date_trunc('month', {_TS.format(c='timestamp')}) AS m FROM rating_feed WHERE timestamp IS NOT NULL)
"""


def month_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month of the ratings: first day, next month's first day and partition name."""
    ratings = typed_ratings(_ratings(spark, data_dir)).where(F.col("timestamp").isNotNull())
    months = ratings.select(month_key("timestamp").alias("month")).distinct()
    return months.select("month", *[c.alias(n) for n, c in month_bounds("month").items()])


DROP_MONTHS_SQL = f"""
SELECT DISTINCT drop_date, strftime({_TS.format(c='timestamp')}, '%Y-%m') AS month FROM rating_feed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
"""


def drop_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event months each rating drop touches: the partitions its run rewrites."""
    rows = typed_ratings(_ratings(spark, data_dir)).dropna(subset=RATING_COLUMNS)
    return distinct_months(rows, "timestamp", by=[DROP_COLUMN])


# ---------------------------------------------------------------- aggregates


LOAD_STATS_SQL = f"""
SELECT drop_date, count(*) AS records, max({_TS.format(c='timestamp')}) AS max_event
FROM (SELECT DISTINCT drop_date, user_id, item_id, rating, timestamp FROM rating_feed)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
GROUP BY drop_date
"""


def drop_load_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating drop: the clean batch size and greatest event instant a load would record."""
    rows = typed_ratings(_ratings(spark, data_dir)).dropna(subset=RATING_COLUMNS).distinct()
    return rows.groupBy(DROP_COLUMN).agg(
        F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("max_event")
    )


MONTHLY_RATINGS_SQL = f"""
SELECT strftime({_TS.format(c='timestamp')}, '%Y-%m') AS month, count(*) AS rows
FROM ({_CLEAN_RATINGS}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL GROUP BY 1
"""


def monthly_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rating rows per calendar event month over the whole history."""
    return group_by_month(clean_ratings(_ratings(spark, data_dir)), "timestamp")


WEEKLY_RATINGS_SQL = f"""
SELECT CAST(TIMESTAMP '1997-09-28' + INTERVAL (floor(date_diff('day', DATE '1997-09-28',
         CAST({_TS.format(c='timestamp')} AS DATE)) / 7) * 7) DAY AS DATE) AS week_start,
       count(*) AS rows, count(DISTINCT user_id) AS users
FROM ({_CLEAN_RATINGS}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL GROUP BY 1
"""


def weekly_ratings_job(spark: SparkSession, data_dir: str, origin: datetime = PIPELINE_START) -> DataFrame:
    """Clean ratings per Sunday-to-Sunday week aligned on pipeline start: rows and distinct users."""
    rows = clean_ratings(_ratings(spark, data_dir))
    return rows.groupBy(week_start("timestamp", origin).alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users")
    )


DUPLICATE_RATING_KEYS_SQL = f"""
SELECT user_id, item_id, {_TS.format(c='timestamp')} AS timestamp, count(DISTINCT rating) AS n_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating, min(drop_date) AS first_drop
FROM rating_feed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id, item_id, timestamp HAVING count(DISTINCT rating) > 1
"""


def duplicate_rating_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys (user, movie, instant) that still carry more than one rating after cleaning.

    Rows are shuffled once, on the key, and sorted, which takes far less memory than a table of all keys. Only keys with different ratings are grouped.
    """
    rows = typed_ratings(_ratings(spark, data_dir)).dropna(subset=RATING_COLUMNS)
    same_key = Window.partitionBy(*RATING_KEY)
    rows = rows.withColumns({"least": F.min("rating").over(same_key), "most": F.max("rating").over(same_key)})
    different = rows.where("least != most").groupBy(*RATING_KEY, "rating").agg(F.min(DROP_COLUMN).alias("first_drop"))
    return (
        different.groupBy(*RATING_KEY)
        .agg(
            F.count("*").alias("n_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("first_drop").alias("first_drop"),
        )
        .where(F.col("n_ratings") > 1)
    )


ORPHAN_RATINGS_SQL = """
SELECT 'item' AS kind, count(*) AS orphan_rows, count(DISTINCT r.item_id) AS orphan_ids
FROM rating_feed r WHERE r.item_id IS NOT NULL AND r.item_id NOT IN (SELECT item_id FROM movie_feed WHERE item_id IS NOT NULL)
UNION ALL
SELECT 'user', count(*), count(DISTINCT r.user_id)
FROM rating_feed r WHERE r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM user_feed WHERE user_id IS NOT NULL)
"""


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose movie or user never appears in its source (references are not enforced).

    Ratings are first counted per id (partial aggregation, so a hot id is one row per task), and only
    the per-id counts meet the anti-join against the distinct source ids. The join input is therefore
    bounded by the number of distinct ids, not ratings, and a skewed id cannot overload a task.
    """
    ratings = _ratings(spark, data_dir)
    out = None
    for kind, col, dataset in (("item", "item_id", "movies"), ("user", "user_id", "users")):
        keys = read_feed(spark, data_dir, dataset).where(F.col(col).isNotNull()).select(col).distinct()
        per_id = ratings.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(keys, col, "left_anti")
        part = orphans.agg(
            F.lit(kind).alias("kind"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_ids"),
        )
        out = part if out is None else out.unionByName(part)
    return out


LATE_RATING_LOSS_SQL = f"""
SELECT drop_date, count(*) AS late_rows, min({_TS.format(c='timestamp')}) AS earliest_event
FROM rating_feed
WHERE drop_date > DATE '1997-09-28' AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL AND {_TS.format(c='timestamp')} < CAST(drop_date AS TIMESTAMP) - INTERVAL 7 DAY
GROUP BY drop_date
"""


def late_rating_loss_job(spark: SparkSession, data_dir: str, pipeline_start: datetime = PIPELINE_START) -> DataFrame:
    """Per weekly drop, the ratings that arrive after their week closed and are never loaded."""
    rows = typed_ratings(_ratings(spark, data_dir)).dropna(subset=RATING_COLUMNS)
    weekly = rows.where(F.col(DROP_COLUMN) > F.lit(as_utc(pipeline_start).date()))
    late = weekly.where(F.col("timestamp") < F.col(DROP_COLUMN).cast("timestamp") - F.expr("INTERVAL 7 DAYS"))
    return late.groupBy(DROP_COLUMN).agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("timestamp").alias("earliest_event")
    )


# ---------------------------------------------------------------- marks


LOAD_LOG_SQL = "SELECT dataset_name, max_value, records_loaded, processing_time FROM load_log"


def load_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored load log as it is, or an empty log with its four columns when there is none."""
    from tierload.sources.load_log import watermark_read

    return watermark_read(spark, f"{data_dir.rstrip('/')}/{LOAD_LOG_TABLE}.parquet")


LATEST_MARKS_SQL = """
SELECT d.dataset_name, m.mark FROM (VALUES ('ratings'), ('movies')) d(dataset_name)
LEFT JOIN (
  SELECT dataset_name, max(CAST(replace(max_value, 'T', ' ') AS TIMESTAMP)) AS mark FROM load_log
  WHERE dataset_name IN ('ratings', 'movies')
    AND regexp_full_match(max_value, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
  GROUP BY dataset_name) m USING (dataset_name)
"""


def latest_marks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest readable stored mark of ratings and of movies (null when none is readable)."""
    return latest_marks(read_table(spark, data_dir, LOAD_LOG_TABLE), ["ratings", "movies"])


NEWER_THAN_MARK_SQL = f"""
WITH mark AS (
  SELECT max(CAST(replace(max_value, 'T', ' ') AS TIMESTAMP)) AS m FROM load_log
  WHERE dataset_name = 'ratings' AND regexp_full_match(max_value, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?'))
SELECT user_id, item_id, rating, {_TS.format(c='timestamp')} AS timestamp
FROM ({_CLEAN_RATINGS}), mark
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
  AND (mark.m IS NULL OR {_TS.format(c='timestamp')} > mark.m)
"""


def newer_than_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings strictly newer than the stored ratings mark; ties drop; no mark keeps all."""
    use_utc(spark)
    mark = latest_mark(read_table(spark, data_dir, LOAD_LOG_TABLE), "ratings")
    return watermark_filter(clean_ratings(_ratings(spark, data_dir)), "timestamp", mark)


# ---------------------------------------------------------------- validation


def column_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed column with its normalised name; ratings and users also turn spaces into ``_``."""
    rows = []
    for dataset in ("movies", "users", "ratings"):
        names = read_feed(spark, data_dir, dataset).columns
        for raw, norm in zip(names, normalized_names(names, dataset in UNDERSCORE_DATASETS)):
            rows.append((dataset, raw, norm))
    return spark.createDataFrame(rows, "dataset string, source_name string, column_name string")


def column_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, missing and extra columns of each feed against its required list (exact names)."""
    frames = {d: read_feed(spark, data_dir, d) for d in ("movies", "users", "ratings")}
    return validate_columns(spark, frames, REQUIRED_COLUMNS)


def _null_profile_sql() -> str:
    tokens = "('NaN','NA','N/A','null','None','')"
    parts = []
    feeds = {
        "movies": ("movie_feed", {"drop_date": "d", "item_id": "n", "movie_title": "s", "release_date": "s", "IMDb_URL": "s", "primary_genre": "s"}),
        "users": ("user_feed", {"drop_date": "d", "user_id": "n", "age": "n", "gender": "s", "occupation": "s", "zip_code": "s"}),
        "ratings": ("rating_feed", {"drop_date": "d", "user_id": "n", "item_id": "n", "rating": "f", "timestamp": "n"}),
    }
    for dataset, (table, cols) in feeds.items():
        for col, kind in cols.items():
            cond = f'"{col}" IS NULL'
            if kind == "s":
                cond += f' OR "{col}" IN {tokens}'
            if kind == "f":
                cond += f' OR isnan("{col}")'
            parts.append(
                f"SELECT '{dataset}' AS dataset, '{col}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing, "
                f"count(*) AS total FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Column lists are those of the feed tables.
NULL_PROFILE_SQL = _null_profile_sql()


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every feed, with the feed's row count; never fails."""
    out = None
    for dataset in ("movies", "users", "ratings"):
        part = profile_nulls(read_feed(spark, data_dir, dataset), dataset)
        out = part if out is None else out.unionByName(part)
    return out


SOURCE_FRESHNESS_SQL = """
SELECT dataset, max(modified_at) AS last_modified,
       max(modified_at) >= TIMESTAMPTZ '2001-07-08 00:00:00+00' - INTERVAL 7 DAY AS fresh
FROM source_files WHERE dataset IS NOT NULL AND modified_at <= TIMESTAMPTZ '2001-07-08 00:00:00+00'
GROUP BY dataset
"""


def source_freshness_job(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2001, 7, 8, tzinfo=UTC), fresh_days: int = 7
) -> DataFrame:
    """Per source, the newest landed file up to ``as_of`` and whether it is fresh enough to process."""
    use_utc(spark)
    return source_freshness(read_table(spark, data_dir, SOURCE_FILES_TABLE), as_of, fresh_days)


def batch_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension drop, the rules its silver batch breaks (which make the gold load reject it)."""
    use_utc(spark)
    movies = constraint_violations(
        clean_movies(read_feed(spark, data_dir, "movies")),
        key=["item_id"],
        not_null={"null_title": "movie_title"},
        by=[DROP_COLUMN],
    ).select(F.lit("movies").alias("dataset"), "*")
    users = constraint_violations(
        clean_users(read_feed(spark, data_dir, "users")),
        key=["user_id"],
        max_length={"long_gender": ("gender", 1)},
        by=[DROP_COLUMN],
    ).select(F.lit("users").alias("dataset"), "*")
    return movies.unionByName(users)


SILVER_STEP_COUNTS_SQL = f"""
WITH mark AS (
  SELECT max(CAST(replace(max_value, 'T', ' ') AS TIMESTAMP)) AS m FROM load_log
  WHERE dataset_name = 'ratings' AND regexp_full_match(max_value, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')),
d AS (SELECT DISTINCT user_id, item_id, rating, timestamp FROM rating_feed WHERE drop_date <= DATE '1998-04-05'),
r AS (SELECT *, {_TS.format(c='timestamp')} AS ts FROM d
      WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
SELECT (SELECT count(*) FROM rating_feed WHERE drop_date <= DATE '1998-04-05') AS rows_read,
       (SELECT count(*) FROM d) AS rows_distinct,
       (SELECT count(*) FROM r) AS rows_required,
       (SELECT count(*) FROM r WHERE ts >= TIMESTAMP '1998-03-29' AND ts < TIMESTAMP '1998-04-05') AS rows_in_window,
       (SELECT count(*) FROM r, mark WHERE ts >= TIMESTAMP '1998-03-29' AND ts < TIMESTAMP '1998-04-05'
          AND (mark.m IS NULL OR ts > mark.m)) AS rows_after_mark
"""


def silver_step_counts_job(
    spark: SparkSession, data_dir: str, start: date = PREVIOUS_RUN_DATE, end: date = RUN_DATE
) -> DataFrame:
    """Row counts after each cleaning step of one weekly silver ratings run.

    One shuffle makes the rows distinct while counting the rows read; one more aggregate counts the
    later steps with conditional counts, so the feed is scanned once.
    """
    use_utc(spark)
    mark = latest_mark(read_table(spark, data_dir, LOAD_LOG_TABLE), "ratings")
    feed = _ratings(spark, data_dir).where(F.col(DROP_COLUMN) <= F.lit(end))
    distinct = typed_ratings(feed).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    required = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    ts = F.col("timestamp")
    window = required & (ts >= F.lit(as_utc(start))) & (ts < F.lit(as_utc(end)))
    after = window & (ts > F.lit(as_utc(mark))) if mark is not None else window
    return distinct.agg(
        F.sum("n").cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count_if(required).alias("rows_required"),
        F.count_if(window).alias("rows_in_window"),
        F.count_if(after).alias("rows_after_mark"),
    )




UNION_DISTINCT_DROPS_SQL = """
SELECT DISTINCT user_id, age, gender, occupation, zip_code FROM user_feed
WHERE drop_date IN (DATE '1998-03-29', DATE '1998-04-05')
"""


def union_distinct_drops_job(
    spark: SparkSession, data_dir: str, stored: date = PREVIOUS_RUN_DATE, new: date = RUN_DATE
) -> DataFrame:
    """Stored user rows of one drop plus the next drop's rows, without duplicates (nulls equal)."""
    from tierload.operators.clean import union_distinct

    users = read_feed(spark, data_dir, "users")
    cols = ["user_id", "age", "gender", "occupation", "zip_code"]
    first = users.where(F.col(DROP_COLUMN) == F.lit(stored)).select(*cols)
    second = users.where(F.col(DROP_COLUMN) == F.lit(new)).select(*cols)
    return union_distinct(first, second)


RATING_VALUE_AUDIT_SQL = """
SELECT drop_date, count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS out_of_range,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating * 2 <> floor(rating * 2)) AS off_step
FROM rating_feed GROUP BY drop_date
"""


def rating_value_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating drop: rows, missing ratings, ratings outside 1 to 5 and ratings off the half-star step.

    The fact table stores any rating, so this report is where out-of-scale values show up.
    """
    r = F.col("rating")
    return _ratings(spark, data_dir).groupBy(DROP_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if((r < 1) | (r > 5)).alias("out_of_range"),
        F.count_if(r.isNotNull() & (r * 2 != F.floor(r * 2))).alias("off_step"),
    )
