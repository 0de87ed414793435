"""Loads that stop while they publish, and their reruns. Users and movies are made up for the test."""

from datetime import datetime, timedelta

import pytest

from tests.conftest import norm_rows
from tierload.plans import recovery, warehouse
from tierload.plans.warehouse import Warehouse, load_gold_users, read_gold_users
from tierload.sources.load_log import watermark_read
from tierload.sources.published import publish, published, read_published
from tierload.sources.storage import path_exists
from tierload.specs import UTC

USERS = "user_id long, gender string, age int, occupation string, zip_code string"


def steps(wh: Warehouse, spark, monkeypatch, stop: str) -> None:
    """Two loads of a user whose zip code changes; the second one stops at ``stop`` and is rerun a day later, then once more."""
    first, second = datetime(1998, 4, 5, tzinfo=UTC), datetime(1998, 4, 12, tzinfo=UTC)
    load_gold_users(spark, wh, spark.createDataFrame([(1, "F", 30, "writer", "01234"), (2, "M", 9, None, None)], USERS), first, first, "a")
    batch = spark.createDataFrame([(1, "F", 31, "writer", "99999")], USERS)
    with monkeypatch.context() as m:
        m.setattr(warehouse, stop, lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            load_gold_users(spark, wh, batch, second, second, "b")
    for days in (1, 0):
        load_gold_users(spark, wh, batch, second + timedelta(days=days), second + timedelta(days=days), "b")


@pytest.mark.parametrize("stop", ["publish", "append_log_rows", "delete_own_path"])
def test_a_rerun_completes_the_load_once(spark, scratch, monkeypatch, stop):
    wh = Warehouse(scratch)
    steps(wh, spark, monkeypatch, stop)
    rows = sorted((r.user_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.zip_code) for r in read_gold_users(spark, wh).collect())
    assert rows == [(1, 5, 12, "01234"), (1, 12, None, "99999"), (2, 5, None, None)]
    assert sorted(r.processing_time.day for r in watermark_read(spark, wh.silver_log).collect()) == [5, 12]
    assert not path_exists(spark, wh.staging("b", "users"))


def test_partitions_switch_together(spark, scratch):
    schema = warehouse.GOLD_MOVIE_SCHEMA.__class__(warehouse.GOLD_MOVIE_SCHEMA.fields[:2])
    table = lambda *rows: spark.createDataFrame([*rows], schema)
    publish(table((1, "a"), (2, "b")), scratch, "movie_title")
    old = read_published(spark, scratch, schema)
    with pytest.raises(recovery.Interruption):
        publish(table((3, "a"), (4, "c")), scratch, "movie_title", before_switch=recovery.interrupt)
    assert norm_rows(read_published(spark, scratch, schema).collect()) == [(1, "a"), (2, "b")]
    publish(table((3, "a"), (4, "c")), scratch, "movie_title")
    publish(table((5, "b")), scratch, "movie_title", add=True)
    assert norm_rows(read_published(spark, scratch, schema).collect()) == [(2, "b"), (3, "a"), (4, "c"), (5, "b")]
    assert norm_rows(read_published(spark, scratch, schema, ["b"]).collect()) == [(2, "b"), (5, "b")]
    assert norm_rows(old.collect()) == [(1, "a"), (2, "b")]  # a reader that began before keeps its table
    assert published(spark, scratch).number == 3


def test_drill_compares_only_folders_that_changed(spark, scratch):
    wh = Warehouse(scratch)
    rows = "user_id long, item_id long, rating double, timestamp timestamp"
    old = spark.createDataFrame([(1, 1, 3.0, datetime(1998, m, 1)) for m in (1, 2, 3)], rows)
    publish(old.withColumn("month", recovery.month_key("timestamp")), wh.gold("ratings"), "month")
    batch = spark.createDataFrame([(1, 1, 4.0, datetime(1998, 3, 1)), (2, 1, 4.0, datetime(1998, 3, 2))], rows)
    seen = []

    def read(folders):
        seen.extend(folders or [])
        return recovery.read_gold_ratings(spark, wh, folders)

    def load(attempt, **options):
        return recovery.load_gold_ratings(spark, wh, batch, datetime(1998, 3, 8), "run", **options)

    found = recovery.recovery_drill(spark, wh, "ratings", read, load)
    assert [r[1:] for r in found] == [("before", 3, 0, 0, 0), ("after_failure", 3, 0, 0, 0), ("after_rerun", 4, 2, 1, 1)]
    assert seen and all(f.endswith("month=1998-03") for f in seen)
