"""Per-run loads and merge steps against the rules restated in pandas, on the sf0.01 and odd tables."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tierload.plans import dimensions, loads, reports, runs
from tierload.plans.silver import clean_movies, clean_users, read_feed

DATA = ["sf_mid", "odd_dir"]
RUN, PREV = date(1998, 4, 5), date(1998, 3, 29)


def _ts(v):
    if v is None:
        return None
    t = pd.Timestamp(v)
    return t.tz_convert(None) if t.tzinfo else t


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _feed(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


@pytest.mark.parametrize("data", DATA)
def test_clean_movies_every_drop(spark, request, data):
    path = request.getfixturevalue(data)
    feed = _feed(path, "movie_feed")
    got = _sorted(
        (r.drop_date, r.item_id, r.movie_title, _ts(r.release_date), r.imdb_url, r.primary_genre)
        for r in clean_movies(read_feed(spark, path, "movies")).collect()
    )
    want = _sorted((d,) + row for d in sorted(feed.drop_date.unique()) for row in brute.silver_movies(feed, d))
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_clean_users_every_drop(spark, request, data):
    path = request.getfixturevalue(data)
    feed = _feed(path, "user_feed")
    got = _sorted(tuple(r) for r in clean_users(read_feed(spark, path, "users")).collect())
    want = _sorted((d,) + row for d in sorted(feed.drop_date.unique()) for row in brute.silver_users(feed, d))
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_silver_snapshot_jobs(spark, request, data):
    path = request.getfixturevalue(data)
    movies = _sorted((r.item_id, r.movie_title, _ts(r.release_date), r.imdb_url, r.primary_genre) for r in loads.silver_movies_job(spark, path).collect())
    assert movies == _sorted(brute.silver_movies(_feed(path, "movie_feed"), RUN))
    users = _sorted(tuple(r) for r in loads.silver_users_job(spark, path).collect())
    assert users == _sorted(brute.silver_users(_feed(path, "user_feed"), RUN))


def _user_rows(df):
    return _sorted(
        (r.user_id, r.gender, r.age, r.occupation, r.zip_code, _ts(r.valid_from), _ts(r.valid_to), r.is_current)
        for r in df.collect()
    )


@pytest.mark.parametrize("data", DATA)
def test_type2_merge_steps(spark, request, data):
    path = request.getfixturevalue(data)
    feed = _feed(path, "user_feed")
    target = brute.gold_users(feed, until=PREV)
    batch = brute.silver_users(feed, RUN)
    t = pd.Timestamp(RUN)
    current = {h[0]: h for h in target if h[7]}
    changed_rows = [b for b in batch if b[0] in current and brute._tracked(current[b[0]][3], current[b[0]][4]) != brute._tracked(b[3], b[4])]
    changed = {b[0] for b in changed_rows}
    assert _sorted((r.user_id,) for r in dimensions.new_user_keys_job(spark, path).collect()) == _sorted(
        {(b[0],) for b in batch if b[0] not in current}
    )
    assert _sorted((r.user_id,) for r in dimensions.changed_user_keys_job(spark, path).collect()) == _sorted((u,) for u in changed)
    flags = {r.user_id: r.changed for r in dimensions.attributes_changed_job(spark, path).collect()}
    assert flags == {u: (u in changed) for u in {b[0] for b in batch if b[0] in current}}
    expired = _user_rows(dimensions.expire_versions_job(spark, path))
    assert expired == _sorted(tuple(current[u][:6]) + (t, False) for u in changed)
    opened = _user_rows(dimensions.open_versions_job(spark, path))
    assert opened == _sorted((b[0], b[2], b[1], b[3], b[4], t, None, True) for b in changed_rows)
    import copy

    want = brute.scd2_step(copy.deepcopy(target), batch, t)
    assert _user_rows(dimensions.merge_users_job(spark, path)) == _sorted(tuple(h) for h in want)


@pytest.mark.parametrize("data", DATA)
def test_type1_merge(spark, request, data):
    path = request.getfixturevalue(data)
    feed = _feed(path, "movie_feed")
    dim = brute.gold_movies(feed[feed.drop_date <= PREV])
    batch = brute.silver_movies(feed, RUN)
    if len({b[0] for b in batch}) == len(batch):
        for b in batch:
            dim[b[0]] = b
    got = _sorted((r.item_id, r.movie_title, _ts(r.release_date), r.imdb_url, r.primary_genre) for r in dimensions.merge_movies_job(spark, path).collect())
    assert got == _sorted(dim.values())


def _rating_rows(df):
    return _sorted((r.user_id, r.item_id, r.rating, _ts(r.timestamp), r.month) for r in df.collect())


def _initial(feed):
    rows = brute.clean_ratings(feed[feed.drop_date <= date(1997, 9, 28)])
    return rows[rows.ts <= brute.START]


def _week(feed, log):
    rows = brute.clean_ratings(feed[feed.drop_date <= RUN])
    rows = rows[(rows.ts >= pd.Timestamp(PREV)) & (rows.ts < pd.Timestamp(RUN))]
    marks = [
        pd.Timestamp(v.replace("T", " "))
        for d, v in zip(log.dataset_name, log.max_value)
        if d == "ratings" and v is not None and pd.Series([v]).str.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?").iloc[0]
    ]
    return rows[rows.ts > max(marks)] if marks else rows


def _as_rows(df, month=None):
    return [
        (int(r.user_id), int(r.item_id), float(r.rating), r.ts, month or r.ts.strftime("%Y-%m"))
        for r in df.itertuples(index=False)
    ]


@pytest.mark.parametrize("data", DATA)
def test_silver_rating_runs(spark, request, data):
    path = request.getfixturevalue(data)
    feed, log = _feed(path, "rating_feed"), _feed(path, "load_log")
    initial, week = _as_rows(_initial(feed), "1997-09"), _as_rows(_week(feed, log))
    assert _rating_rows(loads.silver_ratings_initial_job(spark, path)) == _sorted(initial)
    assert _rating_rows(loads.silver_ratings_week_job(spark, path)) == _sorted(week)
    assert _rating_rows(loads.rerun_after_failure_job(spark, path)) == _sorted(initial + week)
    assert _rating_rows(loads.month_append_twice_job(spark, path)) == _sorted(initial + week)
    appended = loads.log_after_week_job(spark, path).collect()
    assert len(appended) == len(log) + 1
    new = [r for r in appended if r.processing_time == datetime(2024, 9, 16, 6, 30)]
    if week:
        w = _week(feed, log)
        assert [(r.dataset_name, r.max_value, r.records_loaded) for r in new] == [
            ("ratings", w.ts.max().strftime("%Y-%m-%dT%H:%M:%S"), len(w))
        ]


def test_absent_partition_is_empty_with_columns(spark, sf_mid):
    df = loads.absent_partition_job(spark, sf_mid)
    assert df.count() == 0
    assert df.columns == ["user_id", "item_id", "rating", "timestamp", "month"]


@pytest.mark.parametrize("data", DATA)
def test_weekly_run_status(spark, request, data):
    path = request.getfixturevalue(data)
    status = {(r.dataset, r.layer): (r.status, r.rows) for r in runs.weekly_run_job(spark, path).collect()}
    assert len(status) == 9
    for dataset, table in (("movies", "movie_feed"), ("users", "user_feed"), ("ratings", "rating_feed")):
        feed = _feed(path, table)
        assert status[(dataset, "bronze")] == ("loaded", int((feed.drop_date == RUN).sum()))
    files = _feed(path, "source_files")
    as_of = pd.Timestamp("1998-04-05 12:00", tz="UTC")
    for dataset in ("movies", "users", "ratings"):
        mine = files[(files.dataset == dataset) & (files.modified_at <= as_of)]
        fresh = len(mine) and mine.modified_at.max() >= as_of - timedelta(days=7)
        silver, gold = status[(dataset, "silver")], status[(dataset, "gold")]
        if not fresh:
            assert silver == ("stale", 0) and gold == ("stale", 0)
            continue
        assert silver[0] in ("loaded", "empty")
        assert gold[0] in ("loaded", "rejected", "empty")
        if gold[0] == "loaded":
            assert gold[1] == silver[1]
    if status[("users", "silver")][0] == "loaded":
        batch = brute.silver_users(_feed(path, "user_feed"), RUN)
        assert status[("users", "silver")][1] == len(batch)


def test_initial_run_status(spark, sf_mid):
    status = {(r.dataset, r.layer): (r.status, r.rows) for r in runs.initial_run_job(spark, sf_mid).collect()}
    assert status[("ratings", "silver")] == ("loaded", len(_initial(_feed(sf_mid, "rating_feed"))))
    assert status[("ratings", "gold")][0] in ("loaded", "rejected")


@pytest.mark.parametrize("data", DATA)
def test_batch_constraints(spark, request, data):
    path = request.getfixturevalue(data)
    got = _sorted(tuple(r) for r in reports.batch_constraints_job(spark, path).collect())
    want = []
    movies, users = _feed(path, "movie_feed"), _feed(path, "user_feed")
    for d in sorted(movies.drop_date.unique()):
        batch = brute.silver_movies(movies, d)
        ids = pd.Series([b[0] for b in batch])
        dup = int((ids.value_counts() > 1).sum()) if len(ids) else 0
        if dup:
            want.append(("movies", d, "duplicate_key", dup))
    for d in sorted(users.drop_date.unique()):
        batch = brute.silver_users(users, d)
        ids = pd.Series([b[0] for b in batch])
        dup = int((ids.value_counts() > 1).sum()) if len(ids) else 0
        long = sum(1 for b in batch if b[2] is not None and len(b[2]) > 1)
        if dup:
            want.append(("users", d, "duplicate_key", dup))
        if long:
            want.append(("users", d, "long_gender", long))
    assert got == _sorted(want)


def test_profile_nulls_counts_tokens_exactly(spark, odd_dir):
    got = {(r.dataset, r.column_name): (r.missing, r.total) for r in reports.null_profile_job(spark, odd_dir).collect()}
    users = _feed(odd_dir, "user_feed")
    tokens = {"NaN", "NA", "N/A", "null", "None", ""}
    occ = int(users.occupation.isna().sum() + users.occupation.isin(tokens).sum())
    assert got[("users", "occupation")] == (occ, len(users))
    assert got[("users", "drop_date")] == (0, len(users))


@pytest.mark.parametrize("data", DATA)
def test_silver_step_counts(spark, request, data):
    path = request.getfixturevalue(data)
    feed, log = _feed(path, "rating_feed"), _feed(path, "load_log")
    read = feed[feed.drop_date <= RUN]
    distinct = read[["user_id", "item_id", "rating", "timestamp"]].drop_duplicates()
    required = distinct.dropna(subset=["user_id", "item_id", "rating"])
    ts = pd.to_datetime(required["timestamp"], unit="s")
    in_window = required[(ts >= pd.Timestamp(PREV)) & (ts < pd.Timestamp(RUN))]
    after = _week(feed, log)
    got = tuple(reports.silver_step_counts_job(spark, path).first())
    assert got == (len(read), len(distinct), len(required), len(in_window), len(after))
    assert got[-1] == loads.silver_ratings_week_job(spark, path).count()
