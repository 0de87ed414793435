"""Run-window filters. Bounds are literals, so Parquet min/max statistics can skip row groups."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, functions as F

from tierload.specs import PIPELINE_START, as_utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_cutoff(run_date: date | datetime, pipeline_start: datetime = PIPELINE_START) -> datetime:
    """The movie cutoff: the earlier of the run date and pipeline start, so it never passes the start."""
    return min(as_utc(run_date), as_utc(pipeline_start))


def filter_cutoff(
    df: DataFrame, date_col: Column | str, run_date: date | datetime, pipeline_start: datetime = PIPELINE_START
) -> DataFrame:
    """Keep rows dated on or before the cutoff; null dates drop."""
    return df.where(_col(date_col) <= F.lit(release_cutoff(run_date, pipeline_start)))


def filter_initial_window(df: DataFrame, ts_col: Column | str, pipeline_start: datetime = PIPELINE_START) -> DataFrame:
    """Initial run: keep instants up to and including pipeline start, with no lower bound."""
    return df.where(_col(ts_col) <= F.lit(as_utc(pipeline_start)))


def filter_interval(df: DataFrame, ts_col: Column | str, start: date | datetime, end: date | datetime) -> DataFrame:
    """Weekly run: keep the half-open interval ``[start, end)``."""
    ts = _col(ts_col)
    return df.where((ts >= F.lit(as_utc(start))) & (ts < F.lit(as_utc(end))))


def is_initial_run(interval_end: date | datetime, pipeline_start: datetime = PIPELINE_START) -> bool:
    """A run whose interval ends at or before pipeline start is the initial run."""
    return as_utc(interval_end) <= as_utc(pipeline_start)


def filter_run_window(
    df: DataFrame,
    ts_col: Column | str,
    interval_start: date | datetime,
    interval_end: date | datetime,
    pipeline_start: datetime = PIPELINE_START,
) -> DataFrame:
    """The window of one run: the initial window for an initial run, the interval otherwise."""
    if is_initial_run(interval_end, pipeline_start):
        return filter_initial_window(df, ts_col, pipeline_start)
    return filter_interval(df, ts_col, interval_start, interval_end)
