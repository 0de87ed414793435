"""Ratings in context: every fact with its movie and with its user as they were at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tierload.plans.backfill import gold_ratings_job
from tierload.plans.dimensions import movie_dimension_until, user_history_until
from tierload.session import new_work_dir

USER_ATTRIBUTES = ["gender", "age", "occupation", "zip_code"]
MOVIE_ATTRIBUTES = ["movie_title", "release_date", "primary_genre"]


def with_user_at_time(facts: DataFrame, history: DataFrame, at: str = "timestamp") -> DataFrame:
    """Add the attributes of the user version valid at each fact's instant, and its start as ``user_valid_from``.

    Facts before a user's first version take that first version; users without any have nulls. The versions of a user become one
    row, in order, so the join is a plain one on the user: it neither loses nor doubles facts, and a user
    with very many facts can be split over tasks. A user has at most one version per load.
    """
    return with_version_at_time(facts, user_versions(history), at)


def user_versions(history: DataFrame) -> DataFrame:
    """One row per user with all versions, oldest first."""
    version = F.struct("valid_from", *USER_ATTRIBUTES)
    return history.groupBy("user_id").agg(F.sort_array(F.collect_list(version)).alias("_versions"))


def with_version_at_time(facts: DataFrame, users: DataFrame, at: str = "timestamp") -> DataFrame:
    """As ``with_user_at_time``, from the rows of ``user_versions``."""
    started = F.filter("_versions", lambda v: v["valid_from"] <= F.col(at))
    chosen = F.when(F.size(started) > 0, F.element_at(started, -1)).otherwise(F.element_at("_versions", 1))
    joined = facts.join(users, "user_id", "left").withColumn("_version", F.when(F.col("_versions").isNotNull(), chosen))
    return joined.select(*facts.columns, *(F.col(f"_version.{c}").alias(c) for c in USER_ATTRIBUTES), F.col("_version.valid_from").alias("user_valid_from"))


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and read them back.

    Spark splits the facts of a very frequent key over tasks only if both sides of the join come from a shuffle of their own, not from an aggregate.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_movie(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each fact's movie, nulls where the dimension lacks it. ``movies`` holds each item_id once."""
    return facts.join(movies.select("item_id", *MOVIE_ATTRIBUTES), "item_id", "left")


def ratings_in_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table for analysis: one row per rating fact with its movie and the user's attributes as they stood."""
    facts = gold_ratings_job(spark, data_dir).select("user_id", "item_id", "timestamp", "rating")
    work = new_work_dir(spark, "ratings-in-context")
    movies = stored(movie_dimension_until(spark, data_dir), f"{work}/movies")
    users = stored(user_versions(user_history_until(spark, data_dir)), f"{work}/users")
    wide = with_movie(with_version_at_time(facts, users), movies)
    return wide.select("user_id", "item_id", "timestamp", "rating", *MOVIE_ATTRIBUTES, *USER_ATTRIBUTES, "user_valid_from")
