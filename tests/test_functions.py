"""Column expressions on small rows built here, odd values included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.functions import (
    cast_zip_text,
    is_missing,
    month_bounds,
    months_for_window,
    null_tokens_to_null,
    parse_mark,
    parse_release_date,
    str_strip,
    str_title,
    str_upper,
    week_start,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_every_kind_of_edge_space(spark):
    values = ["\tsci-fi \n", " Title ", "in  ner", "   ", None, "x"]
    assert one_col(spark, values, str_strip) == ["sci-fi", "Title", "in  ner", "", None, "x"]


def test_strip_is_idempotent(spark):
    values = [" 　a b  ", "\r\n"]
    once = one_col(spark, values, str_strip)
    assert one_col(spark, once, str_strip) == once


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("\tsci-fi", "Sci-Fi"),
        ("children's", "Children'S"),
        ("3d art", "3D Art"),
        ("3d concert", "3D Concert"),
        ("WAR", "War"),
        ("film-noir ", "Film-Noir"),
        ("émile zola", "Émile Zola"),
        ("", ""),
    ],
)
def test_title_capitalises_after_every_non_letter(spark, raw, expected):
    assert one_col(spark, [raw], str_title) == [expected]


def test_title_twice_equals_once(spark):
    values = ["sci-fi", "children's", "3d concert", "mIxEd cAsE"]
    once = one_col(spark, values, str_title)
    assert one_col(spark, once, str_title) == once


def test_upper_strips_then_upper_cases(spark):
    assert one_col(spark, [" m", "f\t", "MM"], str_upper) == ["M", "F", "MM"]


def test_null_tokens(spark):
    values = ["NaN", "NA", "N/A", "null", "None", "", " NaN", "nan", "value"]
    assert one_col(spark, values, null_tokens_to_null) == [None] * 6 + [" NaN", "nan", "value"]


def test_zip_text_keeps_leading_zeros_and_missing(spark):
    assert one_col(spark, ["02139", " 02139 ", None, "NaN", "K6S 1Z6", "12345-6789"], cast_zip_text) == [
        "02139",
        "02139",
        None,
        None,
        "K6S 1Z6",
        "12345-6789",
    ]


def test_release_dates(spark):
    values = ["01-Jan-1995", "4-Feb-1971", "4-FEB-1971", "1939-08-01", "junk", "31-Feb-1996", "19??", "0000-00-00",
              "01-Jan-95", " 01-Jan-1995", "unknown", "n/a"]
    got = one_col(spark, values, parse_release_date)
    assert got[:4] == [datetime(1995, 1, 1), datetime(1971, 2, 4), datetime(1971, 2, 4), datetime(1939, 8, 1)]
    assert got[4:] == [None] * 8


def test_mark_text(spark):
    values = ["1997-10-04T23:22:04", "1998-03-30 21:15:00", "1998-03-30 21:15:00.250", "n/a", None, "57350",
              "1998-03-30", "Ratings "]
    got = one_col(spark, values, parse_mark)
    assert got[:3] == [datetime(1997, 10, 4, 23, 22, 4), datetime(1998, 3, 30, 21, 15), datetime(1998, 3, 30, 21, 15, 0, 250000)]
    assert got[3:] == [None] * 5


def test_is_missing_by_type(spark):
    df = spark.createDataFrame([(None, float("nan"), "NA"), (1.0, 2.0, " NA")], "a double, b double, c string")
    row = df.select(
        is_missing("a", T.DoubleType()).alias("a"), is_missing("b", T.DoubleType()).alias("b"),
        is_missing("c", T.StringType()).alias("c"),
    ).collect()
    assert [tuple(r) for r in row] == [(True, True, True), (False, False, False)]


def test_month_bounds(spark):
    df = spark.createDataFrame([("1998-12",), ("2000-02",)], "m string")
    rows = df.select(*[c.alias(n) for n, c in month_bounds("m").items()]).collect()
    assert [(str(r.month_start), str(r.next_start), r.partition_name) for r in rows] == [
        ("1998-12-01", "1999-01-01", "ratings_1998_12"),
        ("2000-02-01", "2000-03-01", "ratings_2000_02"),
    ]


def test_week_start_aligned_on_pipeline_start(spark):
    df = spark.createDataFrame(
        [(datetime(1997, 9, 28),), (datetime(1997, 10, 4, 23, 59, 59),), (datetime(1997, 10, 5),), (datetime(1997, 9, 27),)],
        "ts timestamp",
    )
    got = [str(r[0]) for r in df.select(week_start("ts")).collect()]
    assert got == ["1997-09-28", "1997-09-28", "1997-10-05", "1997-09-21"]


def test_months_for_window_reads_every_overlapping_month():
    assert months_for_window(datetime(1998, 3, 8), datetime(1998, 3, 15)) == ["1998-03"]
    assert months_for_window(datetime(1998, 3, 29), datetime(1998, 4, 5)) == ["1998-03", "1998-04"]
    assert months_for_window(datetime(1998, 3, 25), datetime(1998, 4, 1)) == ["1998-03"]


def test_strip_and_title_match_plain_python_on_random_text(spark):
    import random

    from tests import brute

    rng = random.Random(7)
    alphabet = list("abcXYZ éÉßñ-'3 _/") + ["\t", "\n", " ", " ", "　", "ж", "Ж", "λ", "ﬁ"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", str_strip("v").alias("s"), str_title("v").alias("t")).collect()
    for r in got:
        assert r.s == brute.strip(r.v), repr(r.v)
        assert r.t == brute.title(r.v), repr(r.v)
