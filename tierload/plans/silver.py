"""Silver layer: clean raw drops into typed movie and user snapshots and month-filed ratings.

The builders are set-based: they clean every drop at once with ``drop_date``
kept as a column, so a report over all drops is one scan and one shuffle
instead of one job per drop. ``*_for_run`` selects one run's batch from them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from tierload.functions.text import cast_zip_text, null_tokens_to_null, str_strip, str_title, str_upper
from tierload.functions.time import epoch_to_timestamp, month_key, parse_release_date, wall_clock
from tierload.operators.clean import drop_null_required, normalize_columns
from tierload.operators.filters import filter_run_window
from tierload.operators.watermark import watermark_filter
from tierload.sources.files import read_table
from tierload.specs import (
    DROP_COLUMN,
    FEED_TABLES,
    MOVIE_REQUIRED,
    PIPELINE_START,
    RATING_COLUMNS,
    RATING_REQUIRED,
    USER_REQUIRED,
    as_utc,
)


def read_feed(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """The raw feed of ``movies``, ``users`` or ``ratings`` (all drops)."""
    return read_table(spark, data_dir, FEED_TABLES[dataset])


def _drop_lit(d: date) -> F.Column:
    return F.lit(d).cast("date")


# ---------------------------------------------------------------- movies


def clean_movies(feed: DataFrame, pipeline_start: datetime = PIPELINE_START) -> DataFrame:
    """Silver movie rows of every drop, ``drop_date`` kept.

    Null tokens become null; release dates are parsed; rows equal in all five source columns of a
    drop collapse; rows released after ``min(drop date, pipeline start)`` or undated drop; rows
    without id or title drop; title and URL are stripped; genre is stripped and title-cased.
    """
    df = normalize_columns(feed, spaces_to_underscore=False)
    typed = df.select(
        DROP_COLUMN,
        "item_id",
        null_tokens_to_null("movie_title").alias("movie_title"),
        parse_release_date(null_tokens_to_null("release_date")).alias("release_date"),
        null_tokens_to_null("imdb_url").alias("imdb_url"),
        null_tokens_to_null("primary_genre").alias("primary_genre"),
    ).distinct()
    cutoff = F.least(F.col(DROP_COLUMN).cast("timestamp"), F.lit(as_utc(pipeline_start)))
    kept = drop_null_required(typed.where(F.col("release_date") <= cutoff), MOVIE_REQUIRED)
    return kept.select(
        DROP_COLUMN,
        "item_id",
        str_strip("movie_title").alias("movie_title"),
        "release_date",
        str_strip("imdb_url").alias("imdb_url"),
        str_title("primary_genre").alias("primary_genre"),
    )


def movies_for_run(spark: SparkSession, data_dir: str, run_date: date, pipeline_start: datetime = PIPELINE_START) -> DataFrame:
    """The silver movie batch of the drop of ``run_date``."""
    feed = read_feed(spark, data_dir, "movies").where(F.col(DROP_COLUMN) == _drop_lit(run_date))
    return clean_movies(feed, pipeline_start).drop(DROP_COLUMN)


# ---------------------------------------------------------------- users


def clean_users(feed: DataFrame) -> DataFrame:
    """Silver user rows of every drop, ``drop_date`` kept.

    Null tokens become null; rows without id drop; rows equal in all five source columns of a drop
    collapse before any trimming; gender is stripped and upper-cased, occupation stripped and
    title-cased, zip code kept as stripped text.
    """
    df = normalize_columns(feed, spaces_to_underscore=True)
    typed = df.select(
        DROP_COLUMN,
        "user_id",
        "age",
        null_tokens_to_null("gender").alias("gender"),
        null_tokens_to_null("occupation").alias("occupation"),
        null_tokens_to_null(F.col("zip_code").cast("string")).alias("zip_code"),
    )
    kept = drop_null_required(typed, USER_REQUIRED).distinct()
    return kept.select(
        DROP_COLUMN,
        "user_id",
        F.col("age").cast("int").alias("age"),
        str_upper("gender").alias("gender"),
        str_title("occupation").alias("occupation"),
        cast_zip_text("zip_code").alias("zip_code"),
    )


def users_for_run(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """The silver user batch of the drop of ``run_date``."""
    feed = read_feed(spark, data_dir, "users").where(F.col(DROP_COLUMN) == _drop_lit(run_date))
    return clean_users(feed).drop(DROP_COLUMN)


# ---------------------------------------------------------------- ratings


def typed_ratings(feed: DataFrame) -> DataFrame:
    """Rating rows with normalised names, typed columns and the event instant in ``timestamp``."""
    df = normalize_columns(feed, spaces_to_underscore=True)
    return df.select(
        *([DROP_COLUMN] if DROP_COLUMN in df.columns else []),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("rating").cast("double").alias("rating"),
        epoch_to_timestamp(F.col("timestamp").cast("bigint")).alias("timestamp"),
    )


def clean_ratings(feed: DataFrame) -> DataFrame:
    """Distinct rating rows over the four source columns (drop ignored), complete rows only."""
    rows = typed_ratings(feed).select(*RATING_COLUMNS).distinct()
    return rows.dropna(subset=RATING_COLUMNS)


def clean_ratings_first_drop(feed: DataFrame) -> DataFrame:
    """Distinct complete rating rows with the earliest drop that delivered each, and their instant in epoch ``seconds`` too.

    One shuffle, by ranges of time and then of the rest of the key; whole seconds take less room in it than microseconds. Sorted rows take less memory than a table of all of them.
    """
    key = ["seconds", "user_id", "item_id"]
    complete = typed_ratings(feed).dropna(subset=RATING_COLUMNS)
    rows = complete.withColumn("seconds", F.unix_seconds("timestamp")).drop("timestamp").repartitionByRange(*key)
    earliest = Window.partitionBy(*key, "rating").orderBy(F.asc_nulls_last(DROP_COLUMN))
    first = rows.withColumn("delivery", F.row_number().over(earliest)).where("delivery = 1")
    return first.withColumn("timestamp", F.timestamp_seconds("seconds")).select(*RATING_COLUMNS, "seconds", F.col(DROP_COLUMN).alias("first_drop"))


def rating_batch(
    feed: DataFrame,
    interval_start: date | datetime,
    interval_end: date | datetime,
    mark: datetime | None,
    pipeline_start: datetime = PIPELINE_START,
) -> DataFrame:
    """The silver batch of one run, without its month column.

    Input is every drop delivered by the end of the interval. Rows are made distinct over the four
    source columns, rows without user, movie or rating drop, the run window applies (the initial
    window when the interval ends at or before pipeline start), then the strict mark filter.
    The window is a literal range on ``timestamp``, which Catalyst pushes below the distinct.
    """
    end_date = as_utc(interval_end).date()
    rows = feed.where(F.col(DROP_COLUMN) <= _drop_lit(end_date)).where(
        _epoch_window(interval_start, interval_end, pipeline_start)
    )
    cleaned = drop_null_required(typed_ratings(rows).select(*RATING_COLUMNS).distinct(), RATING_REQUIRED)
    windowed = filter_run_window(cleaned, "timestamp", interval_start, interval_end, pipeline_start)
    return watermark_filter(windowed, "timestamp", mark)


def _epoch_window(
    interval_start: date | datetime, interval_end: date | datetime, pipeline_start: datetime
) -> F.Column:
    """The run window on the raw epoch-seconds column, so Parquet statistics can skip row groups.

    It is implied by the window on the converted instant, which still applies afterwards.
    """
    epoch = F.col("timestamp")
    start = int(as_utc(pipeline_start).timestamp())
    if as_utc(interval_end) <= as_utc(pipeline_start):
        return epoch <= F.lit(start)
    lo, hi = int(as_utc(interval_start).timestamp()), int(as_utc(interval_end).timestamp())
    return (epoch >= F.lit(lo)) & (epoch < F.lit(hi))


def file_batch(batch: DataFrame, interval_end: date | datetime, pipeline_start: datetime = PIPELINE_START) -> DataFrame:
    """Add the silver partition: the start month for the initial run, otherwise the event month."""
    if as_utc(interval_end) <= as_utc(pipeline_start):
        return batch.withColumn("month", F.lit(as_utc(pipeline_start).strftime("%Y-%m")))
    return batch.withColumn("month", month_key("timestamp"))


def batch_stats(batch: DataFrame, cursor: str = "timestamp") -> tuple[int, datetime | None]:
    """Row count and greatest cursor value of a batch, in one aggregate job."""
    top = F.max(cursor)
    if isinstance(batch.schema[cursor].dataType, T.TimestampType):
        top = wall_clock(top)
    row = batch.agg(F.count(F.lit(1)).alias("n"), top.alias("m")).first()
    return int(row["n"]), row["m"]


def mark_string(value: datetime | None) -> str | None:
    """A UTC instant written the way marks are stored."""
    if value is None:
        return None
    return as_utc(value).strftime("%Y-%m-%dT%H:%M:%S")


