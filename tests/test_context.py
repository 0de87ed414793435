"""Ratings joined with users as they were, and recommendations; users, movies and ratings are made up for the tests."""

from datetime import datetime, timezone

import pytest

from tierload.plans import context
from tierload.specs import GOLD_USER_SCHEMA


def at(day: int, hour: int = 0) -> datetime:
    return datetime(1998, 1, day, hour, tzinfo=timezone.utc)


def test_each_fact_takes_the_version_of_its_time(spark):
    history = spark.createDataFrame(
        [(1, "F", 30, "Artist", "1", at(5), at(12), False), (1, "F", 31, "Doctor", None, at(12), None, True), (2, "M", None, None, "2", at(5), None, True)],
        GOLD_USER_SCHEMA,
    )
    facts = [(1, at(1)), (1, at(5)), (1, at(11, 23)), (1, at(12)), (1, at(30)), (2, at(6)), (3, at(6)), (1, at(5))]
    found = context.with_user_at_time(spark.createDataFrame(facts, "user_id long, timestamp timestamp"), history)
    rows = sorted(((r.user_id, r.timestamp.day, r.age, r.occupation, r.user_valid_from and r.user_valid_from.day) for r in found.collect()), key=str)
    first, second = (30, "Artist", 5), (31, "Doctor", 12)
    want = [(1, 1, *first), (1, 5, *first), (1, 5, *first), (1, 11, *first), (1, 12, *second), (1, 30, *second), (2, 6, None, None, 5), (3, 6, None, None, None)]
    assert rows == sorted(want, key=str)


def test_wide_table_keeps_every_fact(spark, odd_dir):
    wide = context.ratings_in_context_job(spark, odd_dir)
    facts = context.gold_ratings_job(spark, odd_dir)
    # A join with an aggregate would leave all facts of a frequent user or movie to one task.
    assert "Aggregate" not in wide._jdf.queryExecution().optimizedPlan().toString()
    assert wide.count() == facts.count() == wide.select("user_id", "item_id", "timestamp").distinct().count()
    users = context.user_history_until(spark, odd_dir)
    assert wide.where("user_valid_from is null").join(users, "user_id", "left_semi").count() == 0


def two_tastes() -> list[tuple]:
    """Users with an even number like movies with an even number, the others the rest; each leaves some out."""
    return [(2**40 + u, m, 5.0 if u % 2 == m % 2 else 1.0, at(1 + (u + m) % 28)) for u in range(40) for m in range(-10, 20) if (u * 7 + m * 3) % 4]
