"""Weekly runs from raw files, some of which cannot be read; the damaged file is made up for the test."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tierload.plans.runs import run_from_files, weekly_run_job
from tierload.plans.silver import read_feed
from tierload.plans.warehouse import Warehouse, read_gold_ratings, read_silver_ratings
from tierload.session import new_work_dir
from tierload.sources.files import read_table
from tierload.sources.load_log import seed_log, watermark_read
from tierload.specs import UTC


def land(spark, data, dataset, drop, path):
    rows = read_feed(spark, data, dataset).where(F.col("drop_date") == F.lit(drop)).drop("drop_date")
    if dataset == "ratings":
        rows = rows.withColumn("channel", F.lit("web"))
    rows.write.option("header", True).option("escape", '"').csv(str(path))
    return str(path)


def files_below(root):
    return {str(p): p.stat().st_mtime_ns for p in root.rglob("*.parquet")} | {str(p): p.stat().st_mtime_ns for p in root.rglob("*.csv")}


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_sources_that_cannot_be_read_leave_their_tables_alone(spark, request, data, tmp_path):
    path = request.getfixturevalue(data)
    wh = Warehouse(str(tmp_path / "warehouse"))
    seed_log(read_table(spark, path, "load_log"), wh.bronze_log)
    for name in ("bronze/users", "silver/users", "silver/movies"):
        spark.range(3).write.parquet(wh.path(*name.split("/")))
    before = {name: files_below(tmp_path / "warehouse" / name) for name in ("bronze/users", "silver/users", "silver/movies")}
    logged = watermark_read(spark, wh.bronze_log).groupBy("dataset_name").count().collect()

    (tmp_path / "users.parquet").write_text("no table at all")
    paths = {"movies": str(tmp_path / "absent"), "users": str(tmp_path / "users.parquet"), "ratings": land(spark, path, "ratings", date(1998, 4, 5), tmp_path / "ratings")}
    found = {(r.dataset, r.layer): (r.status, r.rows, r.warning) for r in run_from_files(spark, wh, paths, path).collect()}

    usual = {(r.dataset, r.layer): (r.status, r.rows) for r in weekly_run_job(spark, path).collect()}
    for dataset, layer in usual:
        if dataset == "ratings":
            assert found[dataset, layer] == (*usual[dataset, layer], "channel" if layer == "bronze" else None)
        else:
            assert found[dataset, layer] == ("failed", 0, None)
    assert before == {name: files_below(tmp_path / "warehouse" / name) for name in before}
    failures = {r.dataset: r.reason for r in spark.read.parquet(wh.path("source_failures")).collect()}
    assert {*failures} == {"movies", "users"} and all(failures.values())
    now = {r[0]: r[1] for r in watermark_read(spark, wh.bronze_log).groupBy("dataset_name").count().collect()}
    assert all(now[name] == n for name, n in logged if name != "ratings")
    if found["ratings", "silver"][0] == "loaded":
        assert "channel" not in read_silver_ratings(spark, wh).columns + read_gold_ratings(spark, wh).columns


def test_a_source_without_a_required_column_fails_alone(spark, odd_dir):
    root = new_work_dir(spark, "short-source")
    rows = read_feed(spark, odd_dir, "users").drop("drop_date", "age")
    rows.write.parquet(f"{root}/users.parquet")
    wh = Warehouse(new_work_dir(spark, "short-warehouse"))
    # Long after the last files, so every other source would be stale.
    found = run_from_files(spark, wh, {"users": f"{root}/users.parquet"}, odd_dir, as_of=datetime(2030, 1, 1, tzinfo=UTC)).collect()
    assert {r.status for r in found} == {"failed"}
    assert "age" in {r.dataset: r.reason for r in spark.read.parquet(wh.path("source_failures")).collect()}["users"]
