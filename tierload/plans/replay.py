"""Set-based replays of many weekly loads at once.

Loading ~200 weekly drops one merge at a time would run ~200 dependent jobs,
each re-reading and rewriting its target. Because every weekly rule here is
a per-key rule over drops in order, the final state can instead be computed
from all drops in one plan:

* type 2 users: per user, a version opens at each accepted drop whose tracked
  values differ from the user's previous accepted appearance (``lag``), and
  closes where the next version opens (``lead``);
* type 1 movies: per movie, the row of the latest accepted drop (``max_by``);
* ratings: each clean row belongs to the run whose window holds its instant,
  provided it was delivered by that run's drop.

Windows partition by the business key, so no single task holds more than one
key's appearances (at most one per drop), however skewed the data. A batch
that breaks its key constraints is refused as a whole, as a weekly load would
refuse it. Tests check the replays against drop-by-drop merges.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, Window, functions as F

from tierload.functions.time import month_key, wall_clock, week_start
from tierload.plans.silver import clean_ratings_first_drop
from tierload.specs import DROP_COLUMN, GOLD_USER_SCHEMA, PIPELINE_START, WEEK, as_utc

USER_VALUES = ["gender", "age", "occupation", "zip_code"]


def _refused_drops(batches: DataFrame, key: str, extra_rules: list[F.Column]) -> DataFrame:
    """Drops whose batch repeats a key or breaks a row rule (a few values, one per drop at most)."""
    per_key = batches.groupBy(DROP_COLUMN, key).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(r).alias(f"r{i}") for i, r in enumerate(extra_rules)]
    )
    bad = F.col("n") > 1
    for i in range(len(extra_rules)):
        bad = bad | (F.col(f"r{i}") > 0)
    return per_key.where(bad).select(DROP_COLUMN).distinct()


def accepted_user_batches(silver_users: DataFrame) -> DataFrame:
    """Silver user rows of the drops a type 2 load accepts (no repeated user, no long gender)."""
    bad = _refused_drops(silver_users, "user_id", [F.coalesce(F.length("gender") > 1, F.lit(False))])
    return silver_users.join(F.broadcast(bad), DROP_COLUMN, "left_anti")


def user_history(silver_users: DataFrame, until: date | None = None, current: DataFrame | None = None) -> DataFrame:
    """The type 2 user history after loading every drop (up to ``until``) in order.

    ``silver_users`` holds the silver rows of every drop with ``drop_date``; each drop loads at
    midnight UTC of its date. With ``current`` (the open versions of an existing history), the
    drops continue that history: the result holds those versions, closed where a drop changes
    them, plus every version the drops open. Without it the history starts empty.
    """
    rows = silver_users if until is None else silver_users.where(F.col(DROP_COLUMN) <= F.lit(until))
    rows = accepted_user_batches(rows)
    events = rows.select("user_id", *USER_VALUES, F.col(DROP_COLUMN).cast("timestamp").alias("valid_from"))
    if current is not None:
        events = current.select("user_id", *USER_VALUES, "valid_from").unionByName(events)
    tracked = F.struct(F.coalesce("occupation", F.lit("")), F.coalesce("zip_code", F.lit("")))
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    opens = events.withColumn("_prev", F.lag(tracked).over(by_user)).where(
        F.col("_prev").isNull() | (F.col("_prev") != tracked)
    )
    versions = opens.withColumn("valid_to", F.lead("valid_from").over(by_user))
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*GOLD_USER_SCHEMA.fieldNames())


def accepted_movie_batches(silver_movies: DataFrame) -> DataFrame:
    """Silver movie rows of the drops a type 1 load accepts (no repeated movie, no missing title)."""
    bad = _refused_drops(silver_movies, "item_id", [F.col("movie_title").isNull()])
    return silver_movies.join(F.broadcast(bad), DROP_COLUMN, "left_anti")


def movie_dimension(silver_movies: DataFrame, until: date | None = None) -> DataFrame:
    """The type 1 movie dimension after loading every drop (up to ``until``) in order.

    Each movie keeps the row of the latest accepted drop that carried it, nulls included. Partial
    aggregation keeps one candidate per movie per task before the shuffle.
    """
    rows = silver_movies if until is None else silver_movies.where(F.col(DROP_COLUMN) <= F.lit(until))
    rows = accepted_movie_batches(rows)
    values = ["movie_title", "release_date", "imdb_url", "primary_genre"]
    latest = rows.groupBy("item_id").agg(F.max_by(F.struct(*values), F.col(DROP_COLUMN)).alias("v"))
    return latest.select("item_id", *[F.col(f"v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- ratings


@dataclass(frozen=True)
class Schedule:
    """The initial run plus weekly runs ``[D - 7 days, D)`` for drops ``D`` up to ``last_drop``."""

    last_drop: date
    pipeline_start: datetime = PIPELINE_START

    @property
    def start(self) -> datetime:
        return as_utc(self.pipeline_start)

    @property
    def initial_run_start(self) -> date:
        return (self.start - WEEK).date()

    @property
    def first_week_start(self) -> date:
        return self.start.date()


def assign_runs(feed: DataFrame, schedule: Schedule) -> DataFrame:
    """Every clean, distinct rating row with the runs that would load it, before any mark.

    A row enters the initial run when its instant is at or before pipeline start and it was
    delivered by the first drop; it enters the weekly run whose window holds its instant when it was
    delivered by that run's drop. A row exactly on pipeline start can enter both (``run_start`` is
    the interval start date of the run). ``repeated`` tells whether the run has another rating of the same (user, movie, instant).

    One shuffle, by ranges of time, serves the cleaning and the comparison of keys, and leaves the rows in order of time.
    """
    clean = clean_ratings_first_drop(feed.where(F.col(DROP_COLUMN) <= F.lit(schedule.last_drop)))
    ts = F.col("timestamp")
    start = F.lit(schedule.start)
    ws = week_start("timestamp", schedule.pipeline_start)
    week_end = F.date_add(ws, 7)
    initial = (ts <= start) & (F.col("first_drop") <= F.lit(schedule.start.date()))
    weekly = (ts >= start) & (F.col("first_drop") <= week_end) & (week_end <= F.lit(schedule.last_drop))
    runs = F.array_compact(
        F.array(F.when(initial, F.lit(schedule.initial_run_start)), F.when(weekly, ws))
    )
    rows = clean.select("user_id", "item_id", "rating", "timestamp", "seconds", F.explode(runs).alias("run_start"))
    same_key = Window.partitionBy("seconds", "user_id", "item_id", "run_start")
    return rows.withColumn("repeated", F.count("*").over(same_key) > 1).drop("seconds")


def run_tops(assigned: DataFrame) -> list[Row]:
    """Per run, in order, the greatest instant and the greatest instant of a repeated (user, movie, instant) key."""
    per_run = assigned.groupBy("run_start").agg(
        wall_clock(F.max("timestamp")).alias("top"),
        wall_clock(F.max(F.when(F.col("repeated"), F.col("timestamp")))).alias("dup_top"),
    )
    return sorted(per_run.collect(), key=lambda r: r["run_start"])


def run_bounds(assigned: DataFrame, refuse_repeated_keys: bool, tops: list[Row] | None = None) -> list[tuple[date, datetime | None]]:
    """The runs a replay loads, in order, each with the mark its rows must exceed.

    It needs one aggregate, ``run_tops``, which a caller may pass to use it again; that has one row per run, so it is bounded by the schedule, not the
    data. Walking the runs in order on the driver then applies the running mark exactly: a run whose
    rows all lie at or below the mark loads nothing; with ``refuse_repeated_keys`` a run with a
    repeated key above the mark is refused whole and moves no mark.
    """
    mark, loaded = None, []
    for r in run_tops(assigned) if tops is None else tops:
        top = as_utc(r["top"])
        dup = as_utc(r["dup_top"]) if r["dup_top"] is not None else None
        if mark is not None and top <= mark:
            continue
        if refuse_repeated_keys and dup is not None and (mark is None or dup > mark):
            continue
        loaded.append((r["run_start"], mark))
        mark = top
    return loaded


def ratings_replay(assigned: DataFrame, refuse_repeated_keys: bool) -> DataFrame:
    """Rows loaded by each run of a replay, with ``run_start``, from the output of ``assign_runs``.

    The running mark is the greatest instant of the earlier loaded batches and a row loads only when
    strictly newer than the mark of its run. Weekly windows are consecutive and disjoint, so in
    practice only first-week rows tied with the initial batch's mark drop, but the marks are applied
    to every run as stated. With ``refuse_repeated_keys`` (gold), a run whose batch repeats a (user,
    movie, instant) key is refused whole. The per-run table is broadcast: it has one row per
    scheduled run.
    """
    return rows_of_runs(assigned, run_bounds(assigned, refuse_repeated_keys))


def rows_of_runs(assigned: DataFrame, bounds: list[tuple[date, datetime | None]]) -> DataFrame:
    """The rows that the given runs load, each run with the mark its rows must exceed."""
    if not bounds:
        return assigned.drop("repeated").limit(0)
    table = assigned.sparkSession.createDataFrame(bounds, "run_start date, mark timestamp")
    rows = assigned.join(F.broadcast(table), "run_start")
    return rows.where(F.col("mark").isNull() | (F.col("timestamp") > F.col("mark"))).drop("mark", "repeated")


def silver_months(rows: DataFrame, schedule: Schedule) -> DataFrame:
    """Silver partition of replayed rows: the start month for the initial run, else the event month."""
    initial = F.col("run_start") == F.lit(schedule.initial_run_start)
    return rows.withColumn(
        "month", F.when(initial, F.lit(schedule.start.strftime("%Y-%m"))).otherwise(month_key("timestamp"))
    )


def run_stats(rows: DataFrame) -> DataFrame:
    """Per run with at least one row: interval start, rows loaded, greatest event instant."""
    return rows.groupBy(F.col("run_start").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.max("timestamp").alias("max_event_time")
    )
