"""Aggregates over rating batches; all use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tierload.functions.time import month_key


def load_stats(df: DataFrame, cursor_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Row count and greatest cursor value of a batch (per ``by`` group): what a load records."""
    aggs = [F.count(F.lit(1)).alias("records"), F.max(cursor_col).alias("max_value")]
    return df.groupBy(*by).agg(*aggs)


def group_by_month(df: DataFrame, ts_col: str | Column) -> DataFrame:
    """Rows per calendar month (``yyyy-MM``) of an instant."""
    return df.groupBy(month_key(ts_col).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def distinct_months(df: DataFrame, ts_col: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """The months a batch touches (per ``by`` group): the partitions a run rewrites."""
    return df.select(*by, month_key(ts_col).alias("month")).distinct()
