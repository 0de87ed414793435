"""Dataset contracts shared by every layer: names, required columns, keys and constants."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import types as T

UTC = timezone.utc

# First load of the warehouse: all history up to this instant is the initial run.
PIPELINE_START = datetime(1997, 9, 28, tzinfo=UTC)
# Weekly runs cover half-open Sunday-to-Sunday intervals aligned on PIPELINE_START.
WEEK = timedelta(days=7)

# Text values the raw sources use to mean "missing".
NULL_TOKENS = ("NaN", "NA", "N/A", "null", "None", "")

# Raw feed table names (one Parquet table per source, one row per line of a drop).
FEED_TABLES = {"movies": "movie_feed", "users": "user_feed", "ratings": "rating_feed"}
LOAD_LOG_TABLE = "load_log"
SOURCE_FILES_TABLE = "source_files"
DROP_COLUMN = "drop_date"

# Columns each raw source must carry, compared case-sensitively.
REQUIRED_COLUMNS = {
    "movies": ["item_id", "movie_title", "release_date", "IMDb_URL", "primary_genre"],
    "ratings": ["user_id", "item_id", "rating", "timestamp"],
    "users": ["user_id", "age", "gender", "occupation", "zip_code"],
}

# Sources whose column names also turn inner spaces into underscores.
UNDERSCORE_DATASETS = ("ratings", "users")

# Columns that must be present for a silver row to survive.
RATING_REQUIRED = ["user_id", "item_id", "rating"]
MOVIE_REQUIRED = ["item_id", "movie_title"]
USER_REQUIRED = ["user_id"]

RATING_COLUMNS = ["user_id", "item_id", "rating", "timestamp"]
RATING_KEY = ["user_id", "item_id", "timestamp"]
MOVIE_KEY = ["item_id"]
USER_KEY = ["user_id"]
# Type 2 user versions open when one of these differs (null equals the empty string).
USER_TRACKED = ["occupation", "zip_code"]

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset_name", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("processing_time", T.TimestampNTZType()),
    ]
)

SILVER_RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("month", T.StringType()),
    ]
)

GOLD_MOVIE_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("movie_title", T.StringType()),
        T.StructField("release_date", T.TimestampType()),
        T.StructField("imdb_url", T.StringType()),
        T.StructField("primary_genre", T.StringType()),
    ]
)

GOLD_USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

GOLD_RATING_SCHEMA = SILVER_RATING_SCHEMA


def as_utc(value: date | datetime) -> datetime:
    """A date or naive datetime read as UTC, or an aware datetime moved to UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def weekly_drops(first: date, last: date) -> list[date]:
    """Sundays of the weekly drops from ``first`` to ``last`` inclusive."""
    out, d = [], first
    while d <= last:
        out.append(d)
        d += WEEK
    return out
