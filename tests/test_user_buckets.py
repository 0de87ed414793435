"""The bucketed user history; its few users are made up for the test."""

from datetime import datetime, timedelta

import pytest

from tests.conftest import norm_rows
from tierload.plans.dimensions import user_history_until
from tierload.plans.user_buckets import merge_into_buckets, partial_user_merge_job, read_history, store_history
from tierload.sources.published import published
from tierload.specs import GOLD_USER_SCHEMA, UTC

START = datetime(1998, 4, 5, tzinfo=UTC)
BATCH = "user_id long, age int, gender string, occupation string, zip_code string"


def test_only_buckets_with_changed_users_are_rewritten(spark, scratch):
    store_history(spark.createDataFrame([], GOLD_USER_SCHEMA), scratch)
    first = [(i, 30, "F", "Writer", "01234") for i in (-1, 0, 1, 2, 257)]
    assert merge_into_buckets(spark, scratch, spark.createDataFrame(first, BATCH), START) == [0, 1, 2, 255]
    before = published(spark, scratch).parts
    batch = spark.createDataFrame([(1, 31, "F", "Writer", "01234"), (257, 30, "F", "Artist", None), (3, 20, None, None, None), (0, 30, "F", "Writer", "01234")], BATCH)
    assert merge_into_buckets(spark, scratch, batch, START + timedelta(days=7)) == [1, 3]
    after = published(spark, scratch).parts
    assert {b for b in after if after[b] != before.get(b)} == {"1", "3"}
    rows = {(r["user_id"], r["occupation"], r["is_current"]) for r in read_history(spark, scratch).collect()}
    assert rows == {(i, "Writer", True) for i in (-1, 0, 1, 2)} | {(257, "Writer", False), (257, "Artist", True), (3, None, True)}
    assert merge_into_buckets(spark, scratch, batch, START + timedelta(days=14)) == []
    assert published(spark, scratch).parts == after


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_buckets_hold_the_whole_history_after_the_load(spark, request, data, monkeypatch):
    path = request.getfixturevalue(data)
    roots = []
    monkeypatch.setattr("tierload.plans.user_buckets.read_history", lambda s, root: roots.append(root) or read_history(s, root))
    report = partial_user_merge_job(spark, path).collect()
    assert norm_rows(read_history(spark, roots[0]).drop("bucket").collect()) == norm_rows(user_history_until(spark, path).collect())
    assert report and all(r["rewritten"] == (r["opened"] > 0) and r["closed"] <= r["opened"] for r in report)
    assert any(r["rewritten"] for r in report)
