"""Storage behaviour: partition-local rewrites, staging cleanup, replays that add nothing, plan shape."""

import contextlib
import io
from datetime import date, datetime, timezone

import pytest

from tierload.plans import reports
from tierload.plans.silver import file_batch, rating_batch, read_feed
from tierload.plans.warehouse import (
    Warehouse,
    ensure_tables,
    gold_ratings_batch,
    load_gold_movies,
    load_gold_ratings,
    load_silver_ratings,
    read_gold_movies,
    read_silver_ratings,
)
from tierload.plans.silver import movies_for_run
from tierload.session import new_work_dir
from tierload.sources.storage import partition_files, path_exists
from tierload.specs import PIPELINE_START, WEEK

UTC = timezone.utc
NOW = datetime(2024, 1, 1, tzinfo=UTC)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_weekly_runs_rewrite_only_touched_months(spark, sf_mid):
    wh = Warehouse(new_work_dir(spark, "test-touched"))
    feed = read_feed(spark, sf_mid, "ratings")
    load_silver_ratings(spark, wh, feed, PIPELINE_START - WEEK, PIPELINE_START, NOW)
    before = partition_files(spark, wh.silver("ratings"), "month", "1997-09")
    assert before
    first = load_silver_ratings(spark, wh, feed, date(1998, 3, 29), date(1998, 4, 5), NOW)
    assert first.status == "loaded"
    assert partition_files(spark, wh.silver("ratings"), "month", "1997-09") == before
    rows = read_silver_ratings(spark, wh).count()
    again = load_silver_ratings(spark, wh, feed, date(1998, 3, 29), date(1998, 4, 5), NOW)
    assert again.status == "empty"  # the logged mark now covers the week
    assert read_silver_ratings(spark, wh).count() == rows


def test_gold_loads_clear_staging_and_replay_is_noop(spark, sf_mid):
    wh = Warehouse(new_work_dir(spark, "test-gold"))
    ensure_tables(spark, wh)
    assert ensure_tables(spark, wh) == []
    batch = movies_for_run(spark, sf_mid, date(1997, 9, 28))
    first = load_gold_movies(spark, wh, batch, NOW, "run1")
    assert first.status in ("loaded", "rejected")
    assert not path_exists(spark, wh.staging("run1", "movies"))
    rows = sorted(map(tuple, read_gold_movies(spark, wh).collect()), key=str)
    load_gold_movies(spark, wh, batch, NOW, "run2")
    assert sorted(map(tuple, read_gold_movies(spark, wh).collect()), key=str) == rows


def test_gold_ratings_week_reads_overlapping_months(spark, sf_mid):
    wh = Warehouse(new_work_dir(spark, "test-gold-ratings"))
    ensure_tables(spark, wh)
    feed = read_feed(spark, sf_mid, "ratings")
    load_silver_ratings(spark, wh, feed, date(1998, 3, 29), date(1998, 4, 5), NOW)
    silver = read_silver_ratings(spark, wh).count()
    batch = gold_ratings_batch(spark, wh, date(1998, 3, 29), date(1998, 4, 5))
    assert batch.count() == silver
    result = load_gold_ratings(spark, wh, batch, NOW, "g1")
    assert result.status in ("loaded", "rejected")


@pytest.mark.parametrize(
    "job",
    [
        reports.monthly_ratings_job,
        reports.weekly_ratings_job,
        reports.genre_titles_job,
        reports.release_dates_job,
        reports.zip_text_job,
        reports.batch_constraints_job,
        reports.null_profile_job,
        reports.orphan_ratings_job,
    ],
)
def test_no_python_in_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_window_reaches_the_scan(spark, sf_small):
    feed = read_feed(spark, sf_small, "ratings")
    batch = file_batch(rating_batch(feed, date(1998, 3, 29), date(1998, 4, 5), None), date(1998, 4, 5))
    plan = _plan(batch)
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan
    assert "LessThanOrEqual(drop_date," in plan


def test_first_week_keeps_initial_files(spark, sf_mid):
    wh = Warehouse(new_work_dir(spark, "test-first-week"))
    feed = read_feed(spark, sf_mid, "ratings")
    load_silver_ratings(spark, wh, feed, PIPELINE_START - WEEK, PIPELINE_START, NOW)
    before = partition_files(spark, wh.silver("ratings"), "month", "1997-09")
    rows = read_silver_ratings(spark, wh).count()
    week = load_silver_ratings(spark, wh, feed, date(1997, 9, 28), date(1997, 10, 5), NOW)
    after = partition_files(spark, wh.silver("ratings"), "month", "1997-09")
    assert set(before) <= set(after)
    assert read_silver_ratings(spark, wh).count() == rows + week.rows
    assert read_silver_ratings(spark, wh).distinct().count() == rows + week.rows


def test_staged_load_leaves_no_staging(spark, sf_mid):
    from tierload.plans import runs

    rows = runs.staged_load_job(spark, sf_mid).collect()
    assert rows and not any(r.staging_left for r in rows)
    users = [r.target_rows for r in rows if r.dataset == "users"]
    assert users == sorted(users)
    ratings = [r for r in rows if r.dataset == "ratings"]
    assert [r.status for r in ratings] == ["loaded", "loaded"]
    assert [r.target_rows for r in ratings] == [ratings[0].rows, ratings[0].rows + ratings[1].rows]


def test_gold_user_loads_refuse_bad_batches(spark):
    from tierload.plans.warehouse import load_gold_users, read_gold_users

    wh = Warehouse(new_work_dir(spark, "test-refuse"))
    ensure_tables(spark, wh)
    cols = "user_id bigint, age int, gender string, occupation string, zip_code string"
    good = spark.createDataFrame([(1, 30, "M", "Doctor", "02139"), (2, 40, "F", "Artist", None)], cols)
    t1 = datetime(1998, 3, 29, tzinfo=UTC)
    assert load_gold_users(spark, wh, good, t1, NOW).status == "loaded"
    before = sorted(map(tuple, read_gold_users(spark, wh).collect()), key=str)
    repeated = spark.createDataFrame([(1, 30, "M", "Doctor", "1"), (1, 30, "M", "Doctor", "2")], cols)
    long_gender = spark.createDataFrame([(3, 20, "MM", "Cook", "3")], cols)
    t2 = datetime(1998, 4, 5, tzinfo=UTC)
    assert load_gold_users(spark, wh, repeated, t2, NOW).status == "rejected"
    assert load_gold_users(spark, wh, long_gender, t2, NOW).status == "rejected"
    changed = spark.createDataFrame([(1, 31, "M", "Doctor", "99999")], cols)
    assert load_gold_users(spark, wh, changed, t1, NOW).status == "rejected"  # not after the current versions
    assert sorted(map(tuple, read_gold_users(spark, wh).collect()), key=str) == before
    assert load_gold_users(spark, wh, changed, t2, NOW).status == "loaded"
    rows = sorted((r.user_id, r.zip_code, r.is_current) for r in read_gold_users(spark, wh).collect())
    assert rows == [(1, "02139", False), (1, "99999", True), (2, None, True)]


def test_gold_movie_and_fact_loads_refuse_repeated_keys(spark):
    from tierload.plans.warehouse import load_gold_movies, load_gold_ratings, read_gold_movies, read_gold_ratings

    wh = Warehouse(new_work_dir(spark, "test-refuse-facts"))
    ensure_tables(spark, wh)
    mcols = "item_id bigint, movie_title string, release_date timestamp, imdb_url string, primary_genre string"
    d = datetime(1995, 1, 1, tzinfo=UTC)
    ok = spark.createDataFrame([(1, "A", d, None, "Drama")], mcols)
    assert load_gold_movies(spark, wh, ok, NOW).status == "loaded"
    dup = spark.createDataFrame([(2, "B", d, None, "War"), (2, "B ", d, None, "War")], mcols)
    assert load_gold_movies(spark, wh, dup, NOW).status == "rejected"
    assert [r.item_id for r in read_gold_movies(spark, wh).collect()] == [1]

    rcols = "user_id bigint, item_id bigint, rating double, timestamp timestamp"
    t = datetime(1998, 4, 1, tzinfo=UTC)
    facts = spark.createDataFrame([(1, 1, 4.0, t), (1, 2, 3.0, t)], rcols)
    assert load_gold_ratings(spark, wh, facts, NOW).status == "loaded"
    clash = spark.createDataFrame([(1, 1, 5.0, t), (1, 1, 2.0, t)], rcols)
    assert load_gold_ratings(spark, wh, clash, NOW).status == "rejected"
    update = spark.createDataFrame([(1, 1, 5.0, t)], rcols)
    assert load_gold_ratings(spark, wh, update, NOW).status == "loaded"
    assert sorted((r.item_id, r.rating, r.month) for r in read_gold_ratings(spark, wh).collect()) == [
        (1, 5.0, "1998-04"),
        (2, 3.0, "1998-04"),
    ]
