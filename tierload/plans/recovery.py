"""A drill for loads that stop while publishing: readers must keep the old table, and the rerun must complete the load exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from tierload.functions.time import month_key
from tierload.plans.backfill import LAST_DROP, assigned_runs
from tierload.plans.dimensions import movie_dimension_until, user_history_until
from tierload.plans.replay import Schedule, accepted_movie_batches, accepted_user_batches, rows_of_runs, run_bounds
from tierload.plans.silver import clean_movies, clean_users, read_feed
from tierload.plans.warehouse import (
    Warehouse,
    closed_on,
    load_gold_movies,
    load_gold_ratings,
    load_gold_users,
    new_run_id,
    read_gold_movies,
    read_gold_ratings,
    read_gold_users,
)
from tierload.session import new_work_dir, use_utc
from tierload.sources.load_log import watermark_read
from tierload.sources.published import folder_files, publish
from tierload.specs import DROP_COLUMN, WEEK, as_utc

DAY = timedelta(days=1)


class Interruption(Exception):
    """Stands for whatever ends a load half-way."""


def interrupt() -> None:
    raise Interruption


def recovery_drill(spark: SparkSession, wh: Warehouse, dataset: str, read: Callable[[list[str] | None], DataFrame], load: Callable[..., object]) -> list[tuple]:
    """Run ``load`` twice, the first time only until its rows are written, and compare what ``read`` finds.

    ``read(folders)`` gives the table's rows, of the given folders only unless they are None. ``load(attempt, before_switch=...)`` must use one run id for both attempts. Returns (table, moment, rows, added, removed, log rows).
    """
    root = wh.gold(dataset)
    before = folder_files(spark, root)
    rows = []

    def note(moment: str) -> None:
        now = folder_files(spark, root)
        # Rows of files that both states share cancel out, so only the others are compared.
        new, old = (read([f for f, files in side.items() if other.get(f) != files]) for side, other in ((now, before), (before, now)))
        logged = watermark_read(spark, wh.silver_log).where(F.col("dataset_name") == dataset).count()
        rows.append((dataset, moment, read(None).count(), new.exceptAll(old).count(), old.exceptAll(new).count(), logged))

    note("before")
    try:
        load(0, before_switch=interrupt)
    except Interruption:
        note("after_failure")
    load(1)
    note("after_rerun")
    return rows


def last_batch(batches: DataFrame) -> tuple[object, DataFrame]:
    """The newest drop date of accepted batches, and its rows."""
    last = batches.agg(F.max(DROP_COLUMN)).first()[0]
    return last, batches.where(F.col(DROP_COLUMN) == F.lit(last)).drop(DROP_COLUMN)


def publish_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the last load of each gold table while it publishes, rerun it a day later, and report what readers found in between.

    A feed without any accepted batch gives no rows for its table.
    """
    use_utc(spark)
    wh = Warehouse(new_work_dir(spark, "publish-recovery"))
    run_id = new_run_id()
    out: list[tuple] = []

    last, movies = last_batch(accepted_movie_batches(clean_movies(read_feed(spark, data_dir, "movies"))))
    if last is not None:
        at = as_utc(last)
        publish(movie_dimension_until(spark, data_dir, last - DAY), wh.gold("movies"))
        out += recovery_drill(spark, wh, "movies", lambda f: read_gold_movies(spark, wh, f), lambda n, **k: load_gold_movies(spark, wh, movies, at + n * DAY, run_id, **k))

    last, users = last_batch(accepted_user_batches(clean_users(read_feed(spark, data_dir, "users"))))
    if last is not None:
        start = as_utc(last)
        history = user_history_until(spark, data_dir, last - DAY).withColumn("closed_on", closed_on(F.col("valid_to")))
        publish(history, wh.gold("users"), "closed_on")
        out += recovery_drill(
            spark, wh, "users", lambda f: read_gold_users(spark, wh, folders=f), lambda n, **k: load_gold_users(spark, wh, users, start + n * DAY, start + n * DAY, run_id, **k)
        )

    assigned = assigned_runs(spark, wh, read_feed(spark, data_dir, "ratings"), Schedule(last_drop=LAST_DROP), new_run_id())
    bounds = run_bounds(assigned, refuse_repeated_keys=True)
    if bounds:
        end = as_utc(bounds[-1][0]) + WEEK
        facts = rows_of_runs(assigned, bounds[:-1]).drop("run_start").withColumn("month", month_key("timestamp"))
        publish(facts, wh.gold("ratings"), "month", sort_by="timestamp", grouped=True)
        batch = rows_of_runs(assigned, bounds[-1:])
        out += recovery_drill(spark, wh, "ratings", lambda f: read_gold_ratings(spark, wh, f), lambda n, **k: load_gold_ratings(spark, wh, batch, end + n * DAY, run_id, **k))
    return spark.createDataFrame(out, "table_name string, moment string, rows bigint, added bigint, removed bigint, log_rows bigint")
