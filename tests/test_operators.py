"""Operators on small frames built here: filters at their bounds, marks, validation and merges."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tierload.operators import merge as M
from tierload.operators.clean import distinct_rows, normalize_columns, normalized_names, union_all, union_distinct
from tierload.operators.filters import filter_cutoff, filter_initial_window, filter_interval
from tierload.operators.watermark import latest_mark, latest_marks, watermark_filter
from tierload.specs import GOLD_USER_SCHEMA, LOAD_LOG_SCHEMA

UTC = timezone.utc
START = datetime(1997, 9, 28, tzinfo=UTC)


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def naive(v):
    return None if v is None else v.replace(tzinfo=None)


def test_initial_window_includes_start(spark):
    df = spark.createDataFrame([(1, ts(1997, 9, 28)), (2, ts(1997, 9, 28, 0, 0, 1)), (3, ts(1990, 1, 1)), (4, None)], "id int, t timestamp")
    assert sorted(r.id for r in filter_initial_window(df, "t").collect()) == [1, 3]


def test_interval_is_half_open(spark):
    df = spark.createDataFrame(
        [(1, ts(1998, 3, 29)), (2, ts(1998, 4, 4, 23, 59, 59)), (3, ts(1998, 4, 5)), (4, ts(1998, 3, 28, 23, 59, 59)), (5, None)],
        "id int, t timestamp",
    )
    assert sorted(r.id for r in filter_interval(df, "t", ts(1998, 3, 29), ts(1998, 4, 5)).collect()) == [1, 2]


def test_cutoff_never_passes_pipeline_start(spark):
    df = spark.createDataFrame([(1, ts(1997, 9, 28)), (2, ts(1997, 12, 1)), (3, None)], "id int, d timestamp")
    assert [r.id for r in filter_cutoff(df, "d", ts(2000, 6, 4)).collect()] == [1]


def test_mark_filter_is_strict_and_optional(spark):
    df = spark.createDataFrame([(1, ts(1998, 3, 30, 21, 14)), (2, ts(1998, 3, 30, 21, 15)), (3, ts(1998, 3, 30, 21, 16))], "id int, t timestamp")
    assert [r.id for r in watermark_filter(df, "t", ts(1998, 3, 30, 21, 15)).collect()] == [3]
    assert len(watermark_filter(df, "t", None).collect()) == 3


def test_latest_mark_ignores_unreadable_and_other_datasets(spark):
    rows = [
        ("ratings", "1998-01-01T00:00:00", 1, datetime(2024, 1, 1)),
        ("ratings", "n/a", 0, datetime(2024, 2, 1)),
        ("ratings", None, 0, datetime(2024, 3, 1)),
        ("Ratings ", "2001-01-01T00:00:00", 1, datetime(2024, 4, 1)),
        ("users", "57350", 1, datetime(2024, 5, 1)),
        ("ratings", "1998-03-30 21:15:00", 1, datetime(2023, 1, 1)),
    ]
    log = spark.createDataFrame(rows, LOAD_LOG_SCHEMA)
    assert latest_mark(log, "ratings") == ts(1998, 3, 30, 21, 15)
    assert latest_mark(log, "users") is None
    marks = {r.dataset_name: r.mark for r in latest_marks(log, ["ratings", "movies"]).collect()}
    assert marks == {"ratings": datetime(1998, 3, 30, 21, 15), "movies": None}


def test_only_unreadable_marks_mean_no_filter(spark):
    log = spark.createDataFrame([("ratings", "n/a", 0, datetime(2024, 1, 1))], LOAD_LOG_SCHEMA)
    assert latest_mark(log, "ratings") is None


def test_normalized_names():
    assert normalized_names([" IMDb_URL", "Movie Title"], False) == ["imdb_url", "movie title"]
    assert normalized_names(["User ID ", "rating"], True) == ["user_id", "rating"]
    with pytest.raises(ValueError):
        normalized_names(["a", " A"], False)


def test_normalize_columns_renames(spark):
    df = spark.createDataFrame([(1,)], "`User ID` int")
    assert normalize_columns(df, True).columns == ["user_id"]


def test_distinct_and_unions_keep_nulls_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 2), (None, 3)], "v string, k int")
    assert distinct_rows(a).count() == 2
    assert union_all(a, b).count() == 5
    assert union_distinct(a, b).count() == 3
    c = spark.createDataFrame([(4,)], "k int")
    assert union_all(a, c).where(F.col("k") == 4).first().v is None


# ---------------------------------------------------------------- merges


def history(spark, rows):
    return spark.createDataFrame(rows, GOLD_USER_SCHEMA)


def batch(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, age int, gender string, occupation string, zip_code string")


T0, T1 = ts(1998, 3, 29), ts(1998, 4, 5)


def test_scd2_cases(spark):
    target = history(
        spark,
        [
            (1, "M", 30, "Doctor", "10001", ts(1997, 9, 28), T0, False),
            (1, "M", 30, "Doctor", "10002", T0, None, True),
            (2, "F", 40, "Artist", None, T0, None, True),
            (3, "M", 50, "Nurse", "30303", T0, None, True),
            (4, "F", 20, "Student", "40404", T0, None, True),
        ],
    )
    src = batch(
        spark,
        [
            (1, 31, "M", "Doctor", "99999"),  # changed zip
            (2, 41, "F", "Artist", ""),  # null to empty string: unchanged
            (3, 55, "F", "Nurse", "30303"),  # age and gender only: unchanged
            (5, 25, "M", "Baker", None),  # new
        ],
    )
    out = M.merge_scd2(target, src, ["user_id"], ["occupation", "zip_code"], T1)
    rows = sorted((r.user_id, r.zip_code, naive(r.valid_from), naive(r.valid_to), r.is_current) for r in out.collect())
    assert rows == [
        (1, "10001", datetime(1997, 9, 28), naive(T0), False),
        (1, "10002", naive(T0), naive(T1), False),
        (1, "99999", naive(T1), None, True),
        (2, None, naive(T0), None, True),
        (3, "30303", naive(T0), None, True),
        (4, "40404", naive(T0), None, True),
        (5, None, naive(T1), None, True),
    ]
    again = M.merge_scd2(out, src, ["user_id"], ["occupation", "zip_code"], ts(1998, 4, 12))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_scd2_steps_agree_with_merge(spark):
    target = history(spark, [(1, "M", 30, "Doctor", "1", T0, None, True), (2, "F", 40, "Artist", "2", T0, None, True)])
    src = batch(spark, [(1, 30, "M", "Doctor", "1b"), (2, 40, "F", "Artist", "2"), (3, 20, "M", "Cook", "3")])
    keys, tracked = ["user_id"], ["occupation", "zip_code"]
    assert [r.user_id for r in M.new_keys(target, src, keys).collect()] == [3]
    assert [r.user_id for r in M.changed_keys(target, src, keys, tracked).collect()] == [1]
    assert {r.user_id: r.changed for r in M.attributes_changed(target, src, keys, tracked).collect()} == {1: True, 2: False}
    expired = M.expire_versions(target, src, keys, tracked, T1).collect()
    assert [(r.user_id, naive(r.valid_to), r.is_current) for r in expired] == [(1, naive(T1), False)]
    opened = M.open_versions(target, src, keys, tracked, T1).collect()
    assert [(r.user_id, r.zip_code, naive(r.valid_from), r.is_current) for r in opened] == [(1, "1b", naive(T1), True)]


def test_scd1_overwrites_with_nulls_and_keeps_absent_keys(spark):
    schema = "item_id bigint, movie_title string, primary_genre string"
    target = spark.createDataFrame([(1, "A", "Drama"), (2, "B", "War")], schema)
    source = spark.createDataFrame([(1, "A2", None), (3, "C", "Crime")], schema)
    out = sorted(map(tuple, M.merge_scd1(target, source, ["item_id"]).collect()))
    assert out == [(1, "A2", None), (2, "B", "War"), (3, "C", "Crime")]
    twice = sorted(map(tuple, M.merge_scd1(M.merge_scd1(target, source, ["item_id"]), source, ["item_id"]).collect()))
    assert twice == out


def test_fact_upsert_updates_rating_only(spark):
    schema = "user_id bigint, item_id bigint, rating double, timestamp timestamp, month string"
    target = spark.createDataFrame([(1, 1, 3.0, T0, "1998-03"), (1, 1, 4.0, T1, "1998-04")], schema)
    source = spark.createDataFrame([(1, 1, None, T0, "1998-03"), (2, 2, 5.0, T1, "1998-04")], schema)
    merged = M.merge_fact(target, source, ["user_id", "item_id", "timestamp"], ["rating"]).collect()
    out = sorted(((r.user_id, r.rating, naive(r.timestamp)) for r in merged), key=str)
    assert out == sorted([(1, None, naive(T0)), (1, 4.0, naive(T1)), (2, 5.0, naive(T1))], key=str)
