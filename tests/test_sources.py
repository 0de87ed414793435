"""Scans and sinks on small files the tests write themselves (the rows are made up for the tests)."""

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tierload.sources.files import ingest_sources, read_csv_text, scan_by_extension, scan_csv, scan_or_empty
from tierload.sources.load_log import watermark_append, watermark_read
from tierload.sources.sinks import sink_bronze, sink_snapshot
from tierload.specs import LOAD_LOG_SCHEMA

# Made-up movie lines: reordered header, quoted comma, doubled quotes, embedded newline, "1.0" id,
# null tokens and padding.
CSV_TEXT = (
    'primary_genre,IMDb_URL,release_date,movie_title,item_id\n'
    '"sci-fi","http://x/1","01-Jan-1995","Heat, Part 2","1.0"\n'
    '"drama","","NaN","The ""Quoted"" One","2"\n'
    '"  crime\t","None","1995-01-01","Two\nLines","3"\n'
    ',N/A,,"  padded  ",4\n'
)


def test_scan_csv_binds_by_header_and_maps_tokens(spark, scratch):
    path = os.path.join(scratch, "movies.csv")
    with open(path, "w") as f:
        f.write(CSV_TEXT)
    df = scan_csv(spark, path, {"item_id": T.LongType()})
    rows = sorted(df.select("item_id", "movie_title", "release_date", "IMDb_URL", "primary_genre").collect())
    assert [tuple(r) for r in rows] == [
        (1, "Heat, Part 2", "01-Jan-1995", "http://x/1", "sci-fi"),
        (2, 'The "Quoted" One', None, None, "drama"),
        (3, "Two\nLines", "1995-01-01", None, "  crime\t"),
        (4, "  padded  ", None, None, None),
    ]


def test_scan_or_empty(spark, scratch):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    empty = scan_or_empty(spark, os.path.join(scratch, "absent"), schema)
    assert empty.count() == 0 and empty.schema == schema
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not parquet")  # a deliberately corrupt file, made up for the test
    with pytest.raises(Exception):
        scan_or_empty(spark, broken, schema).collect()


def test_ingest_sources_reports_failures(spark, scratch):
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        f.write("a,b\n1,x\n")
    frames, failures = ingest_sources(spark, {"good": good, "missing": os.path.join(scratch, "nope")})
    assert frames["good"].count() == 1
    assert list(failures) == ["missing"]


def test_bronze_copy_keeps_padding_and_replaces(spark, scratch):
    first = spark.createDataFrame([(" a ", "\tb"), (None, "")], "x string, y string")
    second = spark.createDataFrame([("  kept  ", "x")], "x string, y string")
    status = sink_bronze({"one": first}, scratch)
    assert status == {"one": None}
    sink_bronze({"one": second}, scratch)
    back = read_csv_text(spark, os.path.join(scratch, "one"), multi_line=True).collect()
    assert [tuple(r) for r in back] == [("  kept  ", "x")]


def test_bronze_failure_does_not_stop_others(spark, scratch):
    bad = spark.createDataFrame([(1,)], "a int").selectExpr("map(a, a) AS m")  # CSV cannot hold maps
    good = spark.createDataFrame([(1,)], "a int")
    status = sink_bronze({"bad": bad, "good": good}, scratch)
    assert status["bad"] is not None and status["good"] is None
    assert read_csv_text(spark, os.path.join(scratch, "good")).count() == 1


def test_snapshot_overwrite_with_empty_keeps_columns(spark, scratch):
    path = os.path.join(scratch, "snap")
    sink_snapshot(spark.createDataFrame([(1, "a")], "k bigint, v string"), path)
    sink_snapshot(spark.createDataFrame([], "k bigint, v string"), path)
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.columns == ["k", "v"]


def test_scan_by_extension_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 2, 4.5, 100), (None, 3, None, None)], "user_id bigint, item_id bigint, rating double, timestamp bigint")
    df.write.parquet(os.path.join(scratch, "r.parquet"))
    df.write.option("header", True).csv(os.path.join(scratch, "r.csv"))
    types = {f.name: f.dataType for f in df.schema.fields}
    a = sorted(map(tuple, scan_by_extension(spark, os.path.join(scratch, "r.parquet")).collect()), key=str)
    b = sorted(map(tuple, scan_by_extension(spark, os.path.join(scratch, "r.csv"), types).collect()), key=str)
    assert a == b == sorted(map(tuple, df.collect()), key=str)


def test_load_log_read_and_append(spark, scratch):
    path = os.path.join(scratch, "log")
    assert watermark_read(spark, path).schema == LOAD_LOG_SCHEMA
    watermark_append(spark, path, "ratings", "1998-01-01T00:00:00", 0, datetime(2024, 1, 1))
    assert watermark_read(spark, path).count() == 0
    watermark_append(spark, path, "ratings", "1998-01-01T00:00:00", 5, datetime(2024, 1, 1))
    watermark_append(spark, path, "ratings", "1998-01-08T00:00:00", 7, datetime(2024, 1, 8))
    rows = sorted(tuple(r) for r in watermark_read(spark, path).collect())
    assert rows == [
        ("ratings", "1998-01-01T00:00:00", 5, datetime(2024, 1, 1)),
        ("ratings", "1998-01-08T00:00:00", 7, datetime(2024, 1, 8)),
    ]


def test_missing_path_is_analysis_error(spark, scratch):
    with pytest.raises(AnalysisException):
        spark.read.parquet(os.path.join(scratch, "nothing")).count()


def test_bronze_copies_keep_empty_strings_apart_from_nulls(spark, scratch):
    rows = [("1", ""), ("2", None), ("3", " padded "), ("4", 'a "b", c')]
    sink_bronze({"texts": spark.createDataFrame(rows, "id string, text string")}, scratch)
    assert sorted(tuple(r) for r in read_csv_text(spark, f"{scratch}/texts").collect()) == rows
