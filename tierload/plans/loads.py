"""Per-run load jobs that write: bronze copies, silver snapshots and month-filed silver ratings.

Each job builds a fresh warehouse under ``spark.checkpoint.dir``, runs its
steps exactly as a scheduled run would, and returns what it stored, read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tierload.functions.text import is_missing
from tierload.operators.quality import validate_columns
from tierload.plans.reports import PREVIOUS_RUN_DATE, RUN_DATE
from tierload.operators.watermark import latest_mark
from tierload.plans.silver import file_batch, movies_for_run, rating_batch, read_feed, users_for_run
from tierload.plans.warehouse import Warehouse, load_silver_ratings, load_silver_snapshot, read_silver_ratings
from tierload.session import new_work_dir, use_utc
from tierload.sources.files import read_csv_text, read_table, scan_or_empty
from tierload.sources.load_log import seed_log, watermark_read
from tierload.sources.sinks import sink_bronze, sink_month_append
from tierload.specs import (
    DROP_COLUMN,
    LOAD_LOG_TABLE,
    PIPELINE_START,
    REQUIRED_COLUMNS,
    SILVER_RATING_SCHEMA,
    UTC,
    WEEK,
    as_utc,
)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(new_work_dir(spark, name))


def drop_sources(spark: SparkSession, data_dir: str, drop: date) -> dict[str, DataFrame]:
    """The raw rows of one drop of each source, without the drop column (what lands as files)."""
    return {dataset: drop_source(spark, data_dir, dataset, drop) for dataset in ("movies", "users", "ratings")}


def drop_source(spark: SparkSession, data_dir: str, dataset: str, drop: date) -> DataFrame:
    """The raw rows of one drop of one source, without the drop column."""
    return read_feed(spark, data_dir, dataset).where(F.col(DROP_COLUMN) == F.lit(drop)).drop(DROP_COLUMN)


# ---------------------------------------------------------------- bronze


def bronze_copies_job(
    spark: SparkSession, data_dir: str, drops: tuple[date, ...] = (PREVIOUS_RUN_DATE, RUN_DATE)
) -> DataFrame:
    """Land each drop in turn as bronze CSV copies (each replacing the last); rows read back per source."""
    wh = fresh_warehouse(spark, "bronze")
    for drop in drops:
        sink_bronze(drop_sources(spark, data_dir, drop), wh.path("bronze"))
    rows = []
    for dataset in ("movies", "users", "ratings"):
        rows.append((dataset, read_csv_text(spark, wh.bronze(dataset), multi_line=True).count()))
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def source_to_bronze(
    spark: SparkSession, wh: Warehouse, sources: dict[str, DataFrame]
) -> tuple[DataFrame, dict, dict[str, int]]:
    """Check required columns (fails before any write), count nulls per column, write bronze copies.

    Returns the null counts (dataset, column_name, null_count), the write status per source (a
    failed copy is reported and does not stop the others) and the rows of each source, all counted
    in one aggregate per source.
    """
    validate_columns(spark, sources, {d: REQUIRED_COLUMNS[d] for d in sources})
    rows, totals = [], {}
    for dataset, df in sources.items():
        fields = df.schema.fields
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(is_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)],
        ).first()
        totals[dataset] = int(agg["rows"])
        rows += [(dataset, f.name, int(agg[f"c{i}"])) for i, f in enumerate(fields)]
    counts = spark.createDataFrame(rows, "dataset string, column_name string, null_count bigint")
    status = sink_bronze(sources, wh.path("bronze"))
    return counts, status, totals


def source_to_bronze_job(spark: SparkSession, data_dir: str, drop: date = RUN_DATE) -> DataFrame:
    """Land one drop of the three sources as bronze copies; report per-column null counts."""
    wh = fresh_warehouse(spark, "source-to-bronze")
    counts, _, _ = source_to_bronze(spark, wh, drop_sources(spark, data_dir, drop))
    return counts


# ---------------------------------------------------------------- silver snapshots


def silver_movies_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, load_time: datetime | None = None
) -> DataFrame:
    """Clean one movie drop into the silver snapshot (replacing it) and log its greatest release date."""
    wh = fresh_warehouse(spark, "silver-movies")
    load_silver_snapshot(spark, wh, "movies", movies_for_run(spark, data_dir, run_date), "release_date", load_time or datetime.now(UTC))
    return spark.read.parquet(wh.silver("movies"))


def silver_users_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, load_time: datetime | None = None
) -> DataFrame:
    """Clean one user drop into the silver snapshot (replacing it) and log its greatest user id."""
    wh = fresh_warehouse(spark, "silver-users")
    load_silver_snapshot(spark, wh, "users", users_for_run(spark, data_dir, run_date), "user_id", load_time or datetime.now(UTC))
    return spark.read.parquet(wh.silver("users"))


def snapshot_replace_job(
    spark: SparkSession, data_dir: str, first: date = PREVIOUS_RUN_DATE, second: date = RUN_DATE
) -> DataFrame:
    """Write the silver movie snapshot of one drop, then replace it with the next drop's; read back."""
    wh = fresh_warehouse(spark, "snapshot")
    now = datetime.now(UTC)
    load_silver_snapshot(spark, wh, "movies", movies_for_run(spark, data_dir, first), "release_date", now)
    load_silver_snapshot(spark, wh, "movies", movies_for_run(spark, data_dir, second), "release_date", now)
    return spark.read.parquet(wh.silver("movies"))


# ---------------------------------------------------------------- silver ratings


def _initial(spark: SparkSession, data_dir: str, wh: Warehouse, pipeline_start: datetime) -> None:
    start = as_utc(pipeline_start)
    feed = read_feed(spark, data_dir, "ratings")
    load_silver_ratings(spark, wh, feed, start - WEEK, start, datetime.now(UTC), pipeline_start)


_TS = "make_timestamp(CAST(timestamp AS BIGINT) * 1000000)"
_MARK = """(SELECT max(CAST(replace(max_value, 'T', ' ') AS TIMESTAMP)) FROM load_log
  WHERE dataset_name = 'ratings'
    AND regexp_full_match(max_value, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?'))"""

SILVER_RATINGS_INITIAL_SQL = f"""
SELECT user_id, item_id, rating, {_TS} AS timestamp, '1997-09' AS month
FROM (SELECT DISTINCT user_id, item_id, rating, timestamp FROM rating_feed WHERE drop_date <= DATE '1997-09-28')
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
  AND {_TS} <= TIMESTAMP '1997-09-28 00:00:00'
"""

SILVER_RATINGS_WEEK_SQL = f"""
SELECT user_id, item_id, rating, {_TS} AS timestamp, strftime({_TS}, '%Y-%m') AS month
FROM (SELECT DISTINCT user_id, item_id, rating, timestamp FROM rating_feed WHERE drop_date <= DATE '1998-04-05')
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
  AND {_TS} >= TIMESTAMP '1998-03-29 00:00:00' AND {_TS} < TIMESTAMP '1998-04-05 00:00:00'
  AND ({_MARK} IS NULL OR {_TS} > {_MARK})
"""


def silver_ratings_initial_job(
    spark: SparkSession, data_dir: str, pipeline_start: datetime = PIPELINE_START
) -> DataFrame:
    """First load of rating history into silver: everything up to pipeline start, in the start month."""
    wh = fresh_warehouse(spark, "silver-ratings-initial")
    _initial(spark, data_dir, wh, pipeline_start)
    return read_silver_ratings(spark, wh)


def _seeded(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A warehouse whose bronze-hop log starts from the stored load log."""
    wh = fresh_warehouse(spark, name)
    seed_log(read_table(spark, data_dir, LOAD_LOG_TABLE), wh.bronze_log)
    return wh


def silver_ratings_week_job(
    spark: SparkSession, data_dir: str, start: date = PREVIOUS_RUN_DATE, end: date = RUN_DATE
) -> DataFrame:
    """One weekly silver ratings run against the stored load log, filed by event month."""
    wh = _seeded(spark, data_dir, "silver-ratings-week")
    load_silver_ratings(spark, wh, read_feed(spark, data_dir, "ratings"), start, end, datetime.now(UTC))
    return read_silver_ratings(spark, wh)


def log_after_week_job(
    spark: SparkSession,
    data_dir: str,
    start: date = PREVIOUS_RUN_DATE,
    end: date = RUN_DATE,
    processing_time: datetime = datetime(2024, 9, 16, 6, 30),
) -> DataFrame:
    """The load log after one weekly silver ratings run: the stored rows plus one row for the run."""
    wh = _seeded(spark, data_dir, "log-append")
    load_silver_ratings(spark, wh, read_feed(spark, data_dir, "ratings"), start, end, processing_time)
    return watermark_read(spark, wh.bronze_log)


def month_append_twice_job(
    spark: SparkSession, data_dir: str, start: date = PREVIOUS_RUN_DATE, end: date = RUN_DATE
) -> DataFrame:
    """Append one weekly batch twice onto the initial silver store; the store holds each row once."""
    wh = fresh_warehouse(spark, "month-append")
    _initial(spark, data_dir, wh, PIPELINE_START)
    mark = latest_mark(read_table(spark, data_dir, LOAD_LOG_TABLE), "ratings")
    batch = file_batch(rating_batch(read_feed(spark, data_dir, "ratings"), start, end, mark), end)
    staged = wh.path("staging", "week")
    batch.write.parquet(staged)
    for _ in range(2):
        stored = spark.read.schema(SILVER_RATING_SCHEMA).parquet(staged)
        sink_month_append(spark, stored, wh.silver("ratings"), SILVER_RATING_SCHEMA)
    return read_silver_ratings(spark, wh)


class _StopAfterWrite(RuntimeError):
    """Raised to stop a run between its partition write and its log append."""


def rerun_after_failure_job(
    spark: SparkSession, data_dir: str, start: date = PREVIOUS_RUN_DATE, end: date = RUN_DATE
) -> DataFrame:
    """A weekly silver run stopped after writing its partitions and before logging, then rerun.

    The rerun reads the same mark (no log row was added), rebuilds the same batch and merges it with
    the stored rows of the touched months, so nothing is doubled and the log gains one row.
    """
    wh = fresh_warehouse(spark, "rerun")
    _initial(spark, data_dir, wh, PIPELINE_START)
    week = wh.with_log("week_log")
    seed_log(read_table(spark, data_dir, LOAD_LOG_TABLE), week.bronze_log)
    feed = read_feed(spark, data_dir, "ratings")

    def stop() -> None:
        raise _StopAfterWrite("stopped between partition write and log append")

    try:
        load_silver_ratings(spark, week, feed, start, end, datetime.now(UTC), after_write=stop)
    except _StopAfterWrite:
        pass
    load_silver_ratings(spark, week, feed, start, end, datetime.now(UTC))
    return read_silver_ratings(spark, wh)


def absent_partition_job(spark: SparkSession, data_dir: str, month: str = "1996-01") -> DataFrame:
    """Read a month the initial silver store does not hold: an empty table with the store's columns."""
    wh = fresh_warehouse(spark, "absent-partition")
    _initial(spark, data_dir, wh, PIPELINE_START)
    root = wh.silver("ratings")
    return scan_or_empty(spark, f"{root}/month={month}", SILVER_RATING_SCHEMA, base_path=root)
