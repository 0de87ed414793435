"""Set-based replays against drop-by-drop loading restated in pandas."""

from datetime import date

import pandas as pd
import pytest

from tests import brute
from tierload.plans import dimensions

DATA = ["sf_small", "odd_dir"]


def _ts(v):
    return None if v is None else pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _sorted(rows):
    return sorted(rows, key=_key)


def _feed(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


@pytest.mark.parametrize("data", DATA)
def test_gold_users_equals_sequential_merges(spark, request, data):
    path = request.getfixturevalue(data)
    got = _sorted(
        (r.user_id, r.gender, r.age, r.occupation, r.zip_code, _ts(r.valid_from), _ts(r.valid_to), r.is_current)
        for r in dimensions.gold_users_job(spark, path).collect()
    )
    want = _sorted(tuple(h) for h in brute.gold_users(_feed(path, "user_feed")))
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_history_invariants(spark, request, data):
    rows = dimensions.gold_users_job(spark, request.getfixturevalue(data)).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for versions in by_user.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(r.is_current for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
        assert versions[-1].valid_to is None


@pytest.mark.parametrize("data", DATA)
def test_gold_movies_equals_sequential_merges(spark, request, data):
    path = request.getfixturevalue(data)
    got = _sorted(
        (r.item_id, r.movie_title, _ts(r.release_date), r.imdb_url, r.primary_genre)
        for r in dimensions.gold_movies_job(spark, path).collect()
    )
    want = _sorted(brute.gold_movies(_feed(path, "movie_feed")).values())
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_user_changes_per_load(spark, request, data):
    path = request.getfixturevalue(data)
    history = brute.gold_users(_feed(path, "user_feed"))
    first = {}
    for h in history:
        first[h[0]] = min(first.get(h[0], h[5]), h[5])
    want = {}
    for h in history:
        row = want.setdefault(h[5], [0, 0, 0])
        row[0 if h[5] == first[h[0]] else 1] += 1
        if h[6] is not None:
            want.setdefault(h[6], [0, 0, 0])[2] += 1
    got = {_ts(r.loaded_at): [r.new_users, r.changed_users, r.closed_versions] for r in dimensions.user_changes_job(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("split", [date(1997, 9, 28), date(1998, 3, 29), date(2000, 1, 2)])
def test_history_continues_from_open_versions(spark, odd_dir, split):
    from pyspark.sql import functions as F

    from tierload.plans.replay import user_history
    from tierload.plans.silver import clean_users, read_feed

    silver = clean_users(read_feed(spark, odd_dir, "users"))
    full = user_history(silver)
    before = user_history(silver, until=split)
    after = user_history(silver.where(F.col("drop_date") > F.lit(split)), current=before.where("is_current"))
    combined = before.where(~F.col("is_current")).unionByName(after)
    assert _sorted(map(tuple, combined.collect())) == _sorted(map(tuple, full.collect()))


def test_runs_are_assigned_and_repeated_keys_found_in_one_shuffle(spark):
    from tierload.plans.replay import Schedule, assign_runs

    first, second, at = date(1997, 9, 28), date(1997, 10, 5), 875_404_800  # the start of the pipeline
    rows = [(first, 1, 1, 3.0, at), (second, 1, 1, 4.0, at), (second, 1, 1, 4.0, at), (second, 2, 1, 5.0, at + 60), (first, 3, 1, 5.0, at - 60)]
    feed = spark.createDataFrame(rows, "drop_date date, user_id long, item_id long, rating double, timestamp long")
    assigned = assign_runs(feed, Schedule(last_drop=second))
    found = sorted((r.user_id, r.rating, r.run_start.day, r.repeated) for r in assigned.collect())
    assert found == [(1, 3.0, 21, False), (1, 3.0, 28, True), (1, 4.0, 28, True), (2, 5.0, 28, False), (3, 5.0, 21, False)]
    assert assigned._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert assigned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
