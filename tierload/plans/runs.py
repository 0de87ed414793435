"""Whole runs of the load: bronze, freshness gates, silver for fresh sources, gold dimensions before facts.

A run returns a status table with one row per dataset and layer. A failure in
one dataset is recorded as ``failed`` and does not stop the others; a stale
source skips its own silver and gold steps only.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from tierload.operators.quality import column_report, source_freshness
from tierload.plans.loads import source_to_bronze
from tierload.plans.reports import PREVIOUS_RUN_DATE, RUN_DATE
from tierload.plans.silver import clean_movies, clean_users, movies_for_run, read_feed, users_for_run
from tierload.plans.warehouse import (
    LoadResult,
    Warehouse,
    ensure_tables,
    gold_ratings_batch,
    load_gold_movies,
    load_gold_ratings,
    load_gold_users,
    load_silver_ratings,
    load_silver_snapshot,
    new_run_id,
)
from tierload.session import new_work_dir, use_utc
from tierload.sources.files import ingest_sources, read_table, scan_by_extension
from tierload.sources.load_log import seed_log
from tierload.sources.storage import delete_own_path, path_exists
from tierload.specs import DROP_COLUMN, LOAD_LOG_TABLE, PIPELINE_START, REQUIRED_COLUMNS, SOURCE_FILES_TABLE, UTC, as_utc

DATASETS = ("movies", "users", "ratings")
STATUS_SCHEMA = "dataset string, layer string, status string, rows bigint"
SOURCE_FAILURE_SCHEMA = "drop_date date, dataset string, reason string"


def _guard(fn) -> LoadResult:
    try:
        return fn()
    except Exception as err:  # one dataset's failure is reported, the others go on
        return LoadResult("failed", 0, f"{type(err).__name__}: {str(err).splitlines()[0] if str(err) else ''}")


def run_once(
    spark: SparkSession,
    wh: Warehouse,
    data_dir: str,
    interval_start: date | datetime,
    interval_end: date | datetime,
    as_of: datetime,
    fresh_days: int = 7,
    pipeline_start: datetime = PIPELINE_START,
    load_time: datetime | None = None,
    feeds: Mapping[str, DataFrame] | None = None,
    failures: Mapping[str, str] | None = None,
) -> list[tuple[str, str, str, int]]:
    """One scheduled run over ``[interval_start, interval_end)`` for the drop of ``interval_end``.

    ``feeds`` takes the place of the feed tables in ``data_dir``. ``failures`` names sources that could not be read, with the reason.
    """
    use_utc(spark)
    load_time = load_time or datetime.now(UTC)
    drop = as_utc(interval_end).date()
    status: list[tuple[str, str, str, int]] = []
    ensure_tables(spark, wh)

    def feed_of(dataset: str) -> DataFrame:
        return read_feed(spark, data_dir, dataset) if feeds is None else feeds[dataset]

    def delivered(dataset: str) -> DataFrame:
        return feed_of(dataset).where(F.col(DROP_COLUMN) == F.lit(drop))

    def bronze_step(dataset: str) -> LoadResult:
        if failures and dataset in failures:
            return LoadResult("failed", 0, failures[dataset])
        _, written, totals = source_to_bronze(spark, wh, {dataset: delivered(dataset).drop(DROP_COLUMN)})
        if written[dataset] is not None:
            return LoadResult("failed", 0, written[dataset])
        return LoadResult("loaded", totals[dataset])

    bronze = {dataset: _guard(lambda: bronze_step(dataset)) for dataset in DATASETS}
    status += [(d, "bronze", bronze[d].status, bronze[d].rows) for d in DATASETS]

    files = read_table(spark, data_dir, SOURCE_FILES_TABLE)
    fresh = {r["dataset"]: bool(r["fresh"]) for r in source_freshness(files, as_of, fresh_days).collect()}

    def silver_step(dataset: str) -> LoadResult:
        if dataset == "movies":
            batch = clean_movies(delivered(dataset), pipeline_start).drop(DROP_COLUMN)
            return load_silver_snapshot(spark, wh, "movies", batch, "release_date", load_time)
        if dataset == "users":
            return load_silver_snapshot(spark, wh, "users", clean_users(delivered(dataset)).drop(DROP_COLUMN), "user_id", load_time)
        return load_silver_ratings(spark, wh, feed_of(dataset), interval_start, interval_end, load_time, pipeline_start)

    silver: dict[str, LoadResult] = {}
    for dataset in DATASETS:
        if bronze[dataset].status == "failed":
            silver[dataset] = LoadResult("failed", 0, "its source could not be landed")
        elif fresh.get(dataset, False):
            silver[dataset] = _guard(lambda: silver_step(dataset))
        else:
            silver[dataset] = LoadResult("stale", 0)
    status += [(d, "silver", silver[d].status, silver[d].rows) for d in DATASETS]

    # The same for every attempt of this interval, so that a rerun takes up what a failed one has staged.
    run_id = f"{as_utc(interval_start):%Y%m%dT%H%M}-{as_utc(interval_end):%Y%m%dT%H%M}"

    def gold_step(dataset: str) -> LoadResult:
        if dataset == "movies":
            return load_gold_movies(spark, wh, spark.read.parquet(wh.silver("movies")), load_time, run_id)
        if dataset == "users":
            return load_gold_users(spark, wh, spark.read.parquet(wh.silver("users")), as_of, load_time, run_id)
        batch = gold_ratings_batch(spark, wh, interval_start, interval_end, pipeline_start)
        return load_gold_ratings(spark, wh, batch, load_time, run_id)

    gold: dict[str, LoadResult] = {}
    for dataset in DATASETS:
        if silver[dataset].status in ("stale", "failed"):
            gold[dataset] = LoadResult(silver[dataset].status, 0)
        else:
            gold[dataset] = _guard(lambda: gold_step(dataset))
    status += [(d, "gold", gold[d].status, gold[d].rows) for d in DATASETS]
    if all(r.status != "failed" for r in gold.values()):
        delete_own_path(spark, wh.path("staging", run_id))
    return status


def run_from_files(
    spark: SparkSession,
    wh: Warehouse,
    paths: Mapping[str, str],
    data_dir: str,
    interval_start: date = PREVIOUS_RUN_DATE,
    interval_end: date = RUN_DATE,
    as_of: datetime = datetime(1998, 4, 5, 12, tzinfo=UTC),
) -> DataFrame:
    """A weekly run whose newest drop of each source is a raw file of ``paths``; earlier drops come from the feeds in ``data_dir``.

    A source that is missing, damaged or without a required column fails in every layer: its tables stay as they are, its load log gets no
    row, and the reason is added to the warehouse's ``source_failures`` table. The other sources load. Unexpected columns reach
    the bronze copy only and are named, comma-separated, in ``warning``.
    """
    use_utc(spark)
    drop = as_utc(interval_end).date()
    earlier = {d: read_feed(spark, data_dir, d).where(F.col(DROP_COLUMN) < F.lit(drop)) for d in DATASETS}
    # Each source has its own column types, so each is read by itself.
    frames, failures = {}, {d: "no file was named" for d in DATASETS if d not in paths}
    for dataset in (d for d in DATASETS if d in paths):
        types = {f.name: f.dataType for f in earlier[dataset].schema}
        read, failed = ingest_sources(spark, {dataset: paths[dataset]}, lambda path: scan_by_extension(spark, path, types))
        frames |= read
        failures |= failed
    report = column_report({d: df.columns for d, df in frames.items()}, {d: REQUIRED_COLUMNS[d] for d in frames})
    extra = {d: [c for name, c, status in report if name == d and status == "extra"] for d in frames}
    for dataset in frames:
        missing = [c for name, c, status in report if name == dataset and status == "missing"]
        if missing:
            failures[dataset] = f"missing required columns: {', '.join(missing)}"
    if failures:
        rows = [(drop, dataset, reason) for dataset, reason in failures.items()]
        spark.createDataFrame(rows, SOURCE_FAILURE_SCHEMA).coalesce(1).write.mode("append").parquet(wh.path("source_failures"))
    feeds = {d: earlier[d].unionByName(df.withColumn(DROP_COLUMN, F.lit(drop)), allowMissingColumns=True) for d, df in frames.items() if d not in failures}
    status = run_once(spark, wh, data_dir, interval_start, interval_end, as_of, feeds=feeds, failures=failures)
    rows = [(*row, ",".join(extra.get(row[0], [])) or None if row[1] == "bronze" else None) for row in status]
    return spark.createDataFrame(rows, f"{STATUS_SCHEMA}, warning string")


def initial_run_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(1997, 9, 28, 12, tzinfo=UTC),
    pipeline_start: datetime = PIPELINE_START,
) -> DataFrame:
    """The first run into an empty warehouse: all history up to pipeline start, with a status table."""
    use_utc(spark)
    wh = Warehouse(new_work_dir(spark, "initial-run"))
    start = as_utc(pipeline_start)
    rows = run_once(spark, wh, data_dir, start - timedelta(days=7), start, as_of, pipeline_start=pipeline_start)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def weekly_run_job(
    spark: SparkSession,
    data_dir: str,
    interval_start: date = PREVIOUS_RUN_DATE,
    interval_end: date = RUN_DATE,
    as_of: datetime = datetime(1998, 4, 5, 12, tzinfo=UTC),
    fresh_days: int = 7,
) -> DataFrame:
    """One scheduled weekly run against the stored load log and empty gold tables."""
    use_utc(spark)
    wh = Warehouse(new_work_dir(spark, "weekly-run"))
    seed_log(read_table(spark, data_dir, LOAD_LOG_TABLE), wh.bronze_log)
    rows = run_once(spark, wh, data_dir, interval_start, interval_end, as_of, fresh_days)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def staged_load_job(
    spark: SparkSession, data_dir: str, drops: tuple[date, ...] = (PREVIOUS_RUN_DATE, RUN_DATE)
) -> DataFrame:
    """Gold loads of consecutive weekly drops through per-run staging: both dimensions, then the week's ratings by way of silver.

    Per drop and dataset: the load's status and rows, the target's rows afterwards, and whether any
    staging folder was left behind (it should not be once a load finished).
    """
    from tierload.plans.warehouse import read_gold_movies, read_gold_ratings, read_gold_users

    use_utc(spark)
    wh = Warehouse(new_work_dir(spark, "staged-load"))
    ensure_tables(spark, wh)
    feed = read_feed(spark, data_dir, "ratings")
    out = []
    for drop in drops:
        run_id = new_run_id()
        t = as_utc(drop)
        week = (t - timedelta(days=7), t)
        movies = load_gold_movies(spark, wh, movies_for_run(spark, data_dir, drop), t, run_id)
        users = load_gold_users(spark, wh, users_for_run(spark, data_dir, drop), t, t, run_id)
        load_silver_ratings(spark, wh, feed, *week, t)
        ratings = load_gold_ratings(spark, wh, gold_ratings_batch(spark, wh, *week), t, run_id)
        loads = (("movies", movies, read_gold_movies), ("users", users, read_gold_users), ("ratings", ratings, read_gold_ratings))
        for name, result, target in loads:
            left = path_exists(spark, wh.staging(run_id, name))
            out.append((drop, name, result.status, result.rows, target(spark, wh).count(), left))
        delete_own_path(spark, wh.path("staging", run_id))
    return spark.createDataFrame(
        out, "drop_date date, dataset string, status string, rows bigint, target_rows bigint, staging_left boolean"
    ).withColumn("drop_date", F.col("drop_date"))
