"""Loads that fail part-way, damaged sources and driver time zones; all rows are made up for the test."""

import os
import time
from datetime import datetime

import pytest

from tierload.plans import warehouse
from tierload.plans.warehouse import Warehouse, load_gold_movies, load_gold_users, read_gold_movies, read_gold_users
from tierload.sources.files import ingest_sources
from tierload.sources.load_log import watermark_read
from tierload.sources.sinks import sink_month_append
from tierload.specs import UTC


def _movie_batch(spark, ids):
    names = warehouse.GOLD_MOVIE_SCHEMA
    rows = spark.createDataFrame([(i, f"Film {i}") for i in ids], "item_id long, movie_title string")
    return rows.selectExpr(*(f.name if f.name in rows.columns else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in names))


def test_failed_movie_publish_keeps_the_old_table(spark, scratch, monkeypatch):
    wh, now = Warehouse(scratch), datetime(1998, 4, 5, tzinfo=UTC)
    load_gold_movies(spark, wh, _movie_batch(spark, range(5)), now)
    with monkeypatch.context() as m:
        m.setattr(warehouse, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            load_gold_movies(spark, wh, _movie_batch(spark, [5]), now)
    assert read_gold_movies(spark, wh).count() == 5
    assert load_gold_movies(spark, wh, _movie_batch(spark, [5]), now).status == "loaded"
    assert read_gold_movies(spark, wh).count() == 6
    assert watermark_read(spark, wh.silver_log).count() == 2


def test_user_load_stopped_before_its_log_row_is_completed_by_a_rerun(spark, scratch, monkeypatch):
    wh, now = Warehouse(scratch), datetime(1998, 4, 5, tzinfo=UTC)
    batch = spark.createDataFrame([(1, "F", 30, "writer", "01234")], "user_id long, gender string, age int, occupation string, zip_code string")
    with monkeypatch.context() as m:
        m.setattr(warehouse, "append_log_rows", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            load_gold_users(spark, wh, batch, now, now)
    assert load_gold_users(spark, wh, batch, now, now).status == "loaded"
    assert load_gold_users(spark, wh, batch, now, now).status == "rejected"
    assert read_gold_users(spark, wh).count() == 1
    assert watermark_read(spark, wh.silver_log).count() == 1


def test_damaged_source_is_reported_and_others_load(spark, scratch):
    good, bad = os.path.join(scratch, "good.csv"), os.path.join(scratch, "bad.csv.gz")
    with open(good, "w") as f:
        f.write("a,b\n1,2\n")
    with open(bad, "wb") as f:
        f.write(b"\x1f\x8b\x08\x00 this is not compressed data")
    frames, failures = ingest_sources(spark, {"good": good, "bad": bad, "absent": os.path.join(scratch, "none")})
    assert set(frames) == {"good"} and set(failures) == {"bad", "absent"}


def test_replay_adds_nothing_in_the_repeated_autumn_hour(spark, scratch, monkeypatch):
    schema = warehouse.SILVER_RATING_SCHEMA
    # 05:30 and 06:30 UTC on that day are both 01:30 in New York.
    rows = spark.sql("select 1L user_id, 2L item_id, 4.0D rating, timestamp_seconds(t) timestamp, '1998-10' month from values (909293400L), (909297000L) as v(t)")
    rows = rows.select(*(rows[f.name].cast(f.dataType) for f in schema))
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for _ in range(2):
            sink_month_append(spark, rows, f"{scratch}/ratings", schema)
    finally:
        monkeypatch.undo()
        time.tzset()
    assert spark.read.parquet(f"{scratch}/ratings").count() == 2
