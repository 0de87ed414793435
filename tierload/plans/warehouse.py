"""Folder layout of one warehouse and the per-run load steps of each layer.

Layout under ``root``::

    bronze/<dataset>/            raw CSV copy of the latest drop, replaced each run
    bronze_log/                  load log of the bronze-to-silver hop (append-only Parquet)
    silver/movies, silver/users  cleaned snapshots, replaced each run
    silver/ratings/month=yyyy-MM month-filed ratings, touched months rewritten
    silver_log/                  load log of the silver-to-gold hop
    gold/movies                  type 1 dimension
    gold/users                   type 2 history by closed_on: 'open' holds current versions, one value per close instant
    gold/ratings                 fact table by event month
    staging/<run>/<dataset>      the staged batch of a load, cleared after it has succeeded

Gold tables are published tables (``sources.published``): a load changes all its partitions at once, and readers see it whole or not at
all. A load stages its batch first. If it stops anywhere, the same run takes up the staged batch with its load instant, publishes
it if that hasn't happened yet, and appends the log row if it is missing. One writer per warehouse.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tierload.functions.time import month_key, months_for_window, wall_clock
from tierload.operators.filters import filter_run_window
from tierload.operators.merge import merge_fact, merge_scd1, merge_scd2
from tierload.operators.quality import check_batch
from tierload.operators.watermark import latest_mark, watermark_filter
from tierload.plans.silver import batch_stats, file_batch, mark_string, rating_batch
from tierload.sources.files import scan_month_partitions, scan_or_empty
from tierload.sources.load_log import append_log_rows, watermark_append, watermark_read
from tierload.sources.published import LogRow, publish, published, read_published
from tierload.sources.sinks import sink_month_append, sink_snapshot
from tierload.sources.storage import delete_own_path, list_partition_values, path_exists
from tierload.specs import (
    GOLD_MOVIE_SCHEMA,
    GOLD_RATING_SCHEMA,
    GOLD_USER_SCHEMA,
    MOVIE_KEY,
    PIPELINE_START,
    RATING_KEY,
    SILVER_RATING_SCHEMA,
    USER_KEY,
    USER_TRACKED,
    UTC,
    as_utc,
)

OPEN = "open"
USER_STORE_SCHEMA = T.StructType(GOLD_USER_SCHEMA.fields + [T.StructField("closed_on", T.StringType())])


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse."""

    root: str
    log_name: str = "bronze_log"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def with_log(self, log_name: str) -> "Warehouse":
        """The same tables, with the bronze-to-silver hop logging to another log folder."""
        return Warehouse(self.root, log_name)

    @property
    def bronze_log(self) -> str:
        return self.path(self.log_name)

    @property
    def silver_log(self) -> str:
        return self.path("silver_log")

    def bronze(self, dataset: str) -> str:
        return self.path("bronze", dataset)

    def silver(self, dataset: str) -> str:
        return self.path("silver", dataset)

    def gold(self, dataset: str) -> str:
        return self.path("gold", dataset)

    def staging(self, run_id: str, dataset: str) -> str:
        return self.path("staging", run_id, dataset)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


@dataclass
class LoadResult:
    """Outcome of one load step: ``loaded``, ``empty`` or ``rejected``, and the rows written."""

    status: str
    rows: int
    detail: str = ""


# ---------------------------------------------------------------- gold tables


def closed_on(valid_to: F.Column) -> F.Column:
    """Partition value of a user version: ``open`` while current, else its close instant."""
    return F.coalesce(F.date_format(valid_to, "yyyyMMddHHmmss"), F.lit(OPEN))


def ensure_tables(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Create the empty gold tables that do not exist yet; safe to repeat. Returns those created."""
    empties = {"movies": (GOLD_MOVIE_SCHEMA, None), "users": (USER_STORE_SCHEMA, "closed_on"), "ratings": (GOLD_RATING_SCHEMA, "month")}
    created = [name for name in empties if published(spark, wh.gold(name)) is None]
    for name in created:
        schema, part = empties[name]
        publish(spark.createDataFrame([], schema), wh.gold(name), part)
    return created


def read_gold_movies(spark: SparkSession, wh: Warehouse, folders: list[str] | None = None) -> DataFrame:
    return read_published(spark, wh.gold("movies"), GOLD_MOVIE_SCHEMA, folders=folders)


def read_gold_users(spark: SparkSession, wh: Warehouse, current_only: bool = False, folders: list[str] | None = None) -> DataFrame:
    """The type 2 history; ``current_only`` reads just the ``open`` partition."""
    df = read_published(spark, wh.gold("users"), USER_STORE_SCHEMA, [OPEN] if current_only else None, folders)
    return df.select(*GOLD_USER_SCHEMA.fieldNames())


def read_gold_ratings(spark: SparkSession, wh: Warehouse, folders: list[str] | None = None) -> DataFrame:
    return read_published(spark, wh.gold("ratings"), GOLD_RATING_SCHEMA, folders=folders)


def read_silver_ratings(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return scan_or_empty(spark, wh.silver("ratings"), SILVER_RATING_SCHEMA)


# ---------------------------------------------------------------- silver steps


def load_silver_snapshot(
    spark: SparkSession, wh: Warehouse, dataset: str, batch: DataFrame, cursor: str, load_time: datetime
) -> LoadResult:
    """Replace a silver snapshot (even with an empty batch) and log ``max(cursor)`` when non-empty."""
    sink_snapshot(batch, wh.silver(dataset))
    stored = spark.read.parquet(wh.silver(dataset))
    n, top = batch_stats(stored, cursor)
    if n:
        value = mark_string(top) if isinstance(top, datetime) else (None if top is None else str(top))
        watermark_append(spark, wh.bronze_log, dataset, value, n, load_time)
        return LoadResult("loaded", n)
    return LoadResult("empty", 0)


def silver_ratings_mark(spark: SparkSession, wh: Warehouse) -> datetime | None:
    """The stored ratings mark of the bronze-to-silver hop."""
    return latest_mark(watermark_read(spark, wh.bronze_log), "ratings")


def load_silver_ratings(
    spark: SparkSession,
    wh: Warehouse,
    feed: DataFrame,
    interval_start: date | datetime,
    interval_end: date | datetime,
    load_time: datetime,
    pipeline_start: datetime = PIPELINE_START,
    after_write=None,
) -> LoadResult:
    """One silver ratings run: batch by window and stored mark, file it, then log it.

    The initial run files every row under the start month; weekly runs file rows by event month. Only
    rows not already stored in a touched month are appended, so no stored file is rewritten and
    rerunning a run whose log append failed adds nothing. An empty batch writes nothing and logs
    nothing. ``after_write`` is called between the partition write and the log append.
    """
    mark = silver_ratings_mark(spark, wh)
    batch = file_batch(rating_batch(feed, interval_start, interval_end, mark, pipeline_start), interval_end, pipeline_start)
    run_id = new_run_id()
    staged = wh.staging(run_id, "silver_ratings")
    batch.write.parquet(staged)
    batch = spark.read.schema(SILVER_RATING_SCHEMA).parquet(staged)
    n, top = batch_stats(batch)
    if n == 0:
        delete_own_path(spark, wh.path("staging", run_id))
        return LoadResult("empty", 0)
    sink_month_append(spark, batch, wh.silver("ratings"), SILVER_RATING_SCHEMA)
    if after_write is not None:
        after_write()
    watermark_append(spark, wh.bronze_log, "ratings", mark_string(top), n, load_time)
    delete_own_path(spark, wh.path("staging", run_id))
    return LoadResult("loaded", n)


# ---------------------------------------------------------------- gold steps


@dataclass(frozen=True)
class Staged:
    """The staged batch of a load. ``load`` names it: the same for every attempt of one run at one load instant."""

    folder: str
    batch: DataFrame
    as_of: datetime
    load_time: datetime
    load: str


EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def stage_batch(spark: SparkSession, wh: Warehouse, dataset: str, batch: DataFrame, as_of: datetime, load_time: datetime, run_id: str | None) -> Staged:
    """Write the batch of a run's load, or take up the one that an earlier attempt of the run has left, with its instants."""
    run_id = run_id or new_run_id()
    folder = wh.staging(run_id, dataset)
    left = [v for v in list_partition_values(spark, folder, "batch") if path_exists(spark, f"{folder}/batch={v}/_SUCCESS")]
    name = left[0] if left else f"{(as_utc(as_of) - EPOCH) // MICROSECOND}-{(as_utc(load_time) - EPOCH) // MICROSECOND}"
    path = f"{folder}/batch={name}"
    if not left:
        batch.write.mode("overwrite").parquet(path)
    first, second = (EPOCH + int(n) * MICROSECOND for n in name.split("-"))
    return Staged(folder, spark.read.schema(batch.schema).parquet(path), first, second, f"{run_id}-{name}")


def log_entry(dataset: str, value: str | None, rows: int, load_time: datetime) -> LogRow:
    return dataset, value, rows, as_utc(load_time).replace(tzinfo=None).isoformat()


def settle_log(spark: SparkSession, wh: Warehouse, dataset: str) -> int:
    """Append the newest publication's log rows unless the log holds them; returns how many were missing.

    Each load calls it after publishing and before the next one publishes, so a load that stopped in between still gets its rows, once.
    """
    newest = published(spark, wh.gold(dataset))
    if newest is None or not newest.log:
        return 0
    rows = [(name, value, n, datetime.fromisoformat(at)) for name, value, n, at in newest.log]
    log = watermark_read(spark, wh.silver_log).where(F.col("processing_time").isin([F.lit(r[3]) for r in rows]))
    held = {tuple(r) for r in log.collect()}
    missing = [r for r in rows if r not in held]
    append_log_rows(spark, wh.silver_log, missing)
    return len(missing)


def load_gold_movies(
    spark: SparkSession, wh: Warehouse, batch: DataFrame, load_time: datetime, run_id: str | None = None, before_switch=None
) -> LoadResult:
    """Stage a silver movie batch, refuse it on a repeated key or missing title, type 1 merge, publish, log."""
    staged = stage_batch(spark, wh, "movies", batch.select(*GOLD_MOVIE_SCHEMA.fieldNames()), load_time, load_time, run_id)
    settle_log(spark, wh, "movies")
    broken = check_batch(staged.batch, MOVIE_KEY, not_null={"null_title": "movie_title"})
    n, top = batch_stats(staged.batch, "release_date")
    if broken or n == 0:
        delete_own_path(spark, staged.folder)
        return LoadResult("rejected" if broken else "empty", 0, str(broken))
    if not _is_published(spark, wh, "movies", staged):
        merged = merge_scd1(read_gold_movies(spark, wh), staged.batch, MOVIE_KEY)
        log = [log_entry("movies", mark_string(top), n, staged.load_time)]
        publish(merged, wh.gold("movies"), load=staged.load, log=log, before_switch=before_switch)
        settle_log(spark, wh, "movies")
    delete_own_path(spark, staged.folder)
    return LoadResult("loaded", n)


def _is_published(spark: SparkSession, wh: Warehouse, dataset: str, staged: Staged) -> bool:
    newest = published(spark, wh.gold(dataset))
    return newest is not None and newest.load == staged.load


def load_gold_users(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    as_of: datetime,
    load_time: datetime,
    run_id: str | None = None,
    current_start: datetime | None = None,
    before_switch=None,
) -> LoadResult:
    """Stage a silver user batch, refuse it on a repeated key or a long gender, type 2 merge, publish, log.

    Only the ``open`` partition and the partition of versions closed at ``as_of`` change; closed history is never read or
    rewritten. A load at or before the latest current version's start is refused, since two versions of a key cannot start at one
    instant, unless it completes the log of that very load. ``current_start`` passes that latest start when the caller already knows it.
    """
    cols = ["user_id", "gender", "age", "occupation", "zip_code"]
    staged = stage_batch(spark, wh, "users", batch.select(*cols), as_of, load_time, run_id)
    settled = settle_log(spark, wh, "users")
    stats = user_batch_stats(staged.batch)
    broken = stats["repeated"] or stats["long"]
    result = LoadResult("loaded", stats["rows"])
    if broken or stats["rows"] == 0:
        result = LoadResult("rejected" if broken else "empty", 0, str(stats) if broken else "")
    elif not _is_published(spark, wh, "users", staged):
        current = read_gold_users(spark, wh, current_only=True)
        latest = current_start if current_start is not None else current.agg(wall_clock(F.max("valid_from"))).first()[0]
        if latest is None or as_utc(latest) < staged.as_of:
            merged = merge_scd2(current, staged.batch, USER_KEY, USER_TRACKED, staged.as_of)
            log = [log_entry("users", str(stats["top"]), stats["rows"], staged.load_time)]
            merged = merged.withColumn("closed_on", closed_on(F.col("valid_to")))
            publish(merged, wh.gold("users"), "closed_on", staged.load, log, before_switch=before_switch)
            settle_log(spark, wh, "users")
        elif not settled or as_utc(latest) > staged.as_of:
            result = LoadResult("rejected", 0, f"load instant {staged.as_of} is not after the current versions")
    delete_own_path(spark, staged.folder)
    return result


def gold_ratings_batch(
    spark: SparkSession,
    wh: Warehouse,
    interval_start: date | datetime,
    interval_end: date | datetime,
    pipeline_start: datetime = PIPELINE_START,
) -> DataFrame:
    """Silver rows of one run for gold: only the months overlapping the window are read.

    An initial run reads from two months before pipeline start up to its month, plus the start
    month, which holds all initial history.
    """
    store = wh.silver("ratings")
    ps = as_utc(pipeline_start)
    if as_utc(interval_end) <= ps:
        two_back = datetime(ps.year if ps.month > 2 else ps.year - 1, (ps.month - 3) % 12 + 1, 1, tzinfo=ps.tzinfo)
        wanted = months_for_window(two_back, ps + timedelta(microseconds=1))
    else:
        wanted = months_for_window(interval_start, interval_end)
    present = [m for m in wanted if path_exists(spark, f"{store}/month={m}")]
    if not present:
        return spark.createDataFrame([], SILVER_RATING_SCHEMA).drop("month")
    rows = scan_month_partitions(spark, store, present, SILVER_RATING_SCHEMA).drop("month")
    mark = latest_mark(watermark_read(spark, wh.silver_log), "ratings")
    windowed = filter_run_window(rows, "timestamp", interval_start, interval_end, pipeline_start)
    return watermark_filter(windowed, "timestamp", mark).distinct()


def load_gold_ratings(
    spark: SparkSession, wh: Warehouse, batch: DataFrame, load_time: datetime, run_id: str | None = None, before_switch=None
) -> LoadResult:
    """Stage a rating batch, refuse it on a repeated key, upsert it into the touched months only, log."""
    batch = batch.select("user_id", "item_id", "rating", "timestamp").withColumn("month", month_key("timestamp"))
    staged = stage_batch(spark, wh, "ratings", batch, load_time, load_time, run_id)
    settle_log(spark, wh, "ratings")
    stats = fact_batch_stats(staged.batch)
    result = LoadResult("loaded", stats["rows"])
    if stats["repeated"] or stats["rows"] == 0:
        result = LoadResult("rejected" if stats["repeated"] else "empty", 0, str(stats) if stats["repeated"] else "")
    elif not _is_published(spark, wh, "ratings", staged):
        log = [log_entry("ratings", mark_string(stats["top"]), stats["rows"], staged.load_time)]
        upsert_months(spark, staged.batch, wh.gold("ratings"), stats["months"], load=staged.load, log=log, before_switch=before_switch)
        settle_log(spark, wh, "ratings")
    delete_own_path(spark, staged.folder)
    return result


def upsert_months(spark: SparkSession, source: DataFrame, root: str, months: list[str] | None = None, **publication) -> list[str]:
    """Upsert facts on their key, reading and rewriting only the months the source touches; all of them change at once.

    ``publication`` goes to ``publish``.
    """
    if months is None:
        months = sorted(r[0] for r in source.select("month").distinct().collect())
    target = read_published(spark, root, GOLD_RATING_SCHEMA, months)
    publish(merge_fact(target, source, RATING_KEY, ["rating"]), root, "month", sort_by="timestamp", **publication)
    return months


def fact_batch_stats(batch: DataFrame) -> dict:
    """Rows, greatest instant, repeated keys and touched months of a fact batch, in one job."""
    per_key = batch.groupBy(*RATING_KEY).agg(F.count(F.lit(1)).alias("n"), F.first("month").alias("month"))
    row = per_key.agg(
        F.sum("n").alias("rows"),
        wall_clock(F.max("timestamp")).alias("top"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.collect_set("month").alias("months"),
    ).first()
    return {
        "rows": int(row["rows"] or 0),
        "top": row["top"],
        "repeated": int(row["repeated"] or 0),
        "months": sorted(row["months"] or []),
    }


def user_batch_stats(batch: DataFrame) -> dict:
    """Rows, greatest id, repeated ids and over-long genders of a user batch, in one job."""
    per_key = batch.groupBy(*USER_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.length("gender") > 1, F.lit(False))).alias("long")
    )
    row = per_key.agg(
        F.sum("n").alias("rows"),
        F.max("user_id").alias("top"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.sum("long").alias("long"),
    ).first()
    return {
        "rows": int(row["rows"] or 0),
        "top": row["top"],
        "repeated": int(row["repeated"] or 0),
        "long": int(row["long"] or 0),
    }
