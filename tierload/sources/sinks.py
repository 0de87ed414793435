"""Sinks: bronze CSV copies, silver snapshots, month-partitioned facts, JDBC tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tierload.functions.time import month_key, wall_clock
from tierload.specs import as_utc


def write_csv_copy(df: DataFrame, path: str) -> None:
    """Replace a CSV copy with header; text is written as is (no trimming, inner quotes doubled)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sink_bronze(frames: Mapping[str, DataFrame], root: str) -> dict[str, str | None]:
    """Write each source as ``<root>/<name>``, replacing the previous copy.

    A failed write is reported and the other sources are still written. Returns the error text (or
    ``None``) per source.
    """
    status: dict[str, str | None] = {}
    for name, df in frames.items():
        try:
            write_csv_copy(df, f"{root}/{name}")
            status[name] = None
        except Exception as err:  # a failed copy must not stop the others
            status[name] = f"{type(err).__name__}: {str(err).splitlines()[0] if str(err) else ''}"
    return status


def sink_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a snapshot table, even with zero rows (an empty table keeps its columns)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(path)


def write_months(df: DataFrame, root: str, column: str = "month", sort_by: str | None = None, grouped: bool = False) -> None:
    """Dynamic partition overwrite: only the partitions (months by default) present in ``df`` are replaced.

    The ``rebalance`` hint groups each partition value into few tasks, so a partition gets few files
    rather than one per task, while AQE still splits a large partition over several tasks. With
    ``sort_by``, rows are sorted within each task (no extra shuffle) so Parquet row-group statistics
    on that column let later range reads skip most of a large partition. ``grouped`` says that each task already
    holds few partition values, as with rows stored in order of time, so that no shuffle is needed.
    """
    if not grouped:
        df = df.hint("rebalance", column)
    if sort_by:
        df = df.sortWithinPartitions(column, sort_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(root)
    )


def append_months(df: DataFrame, root: str, column: str = "month", sort_by: str = "timestamp") -> None:
    """Add rows to their partitions as new files; stored files stay as they are."""
    df.hint("rebalance", column).sortWithinPartitions(column, sort_by).write.mode("append").partitionBy(column).parquet(root)


def sink_month_append(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    schema: T.StructType,
    column: str = "month",
    ts_col: str = "timestamp",
) -> list[str]:
    """Add a batch to the months it touches so that every stored row appears once.

    The stored rows of the touched months, restricted to the batch's time range (a literal range
    that reaches the Parquet scan), are anti-joined out of the batch; only the remaining rows are
    appended as new files. The result equals rewriting each touched month as the union of stored
    and new rows without duplicates, but no stored file is rewritten, which matters when one month
    (the initial one) holds a large share of all rows. A replayed batch appends nothing.
    Returns the touched months.
    """
    from tierload.sources.files import scan_month_partitions
    from tierload.sources.storage import path_exists

    cols = schema.fieldNames()
    new = batch.select(*cols).distinct()
    info = new.agg(
        F.collect_set(column).alias("months"), wall_clock(F.min(ts_col)).alias("lo"), wall_clock(F.max(ts_col)).alias("hi")
    ).first()
    months = sorted(info["months"] or [])
    if not months:
        return []
    present = [m for m in months if path_exists(spark, f"{root}/{column}={m}")]
    if present:
        stored = scan_month_partitions(spark, root, present, schema, column).where(
            F.col(ts_col).between(F.lit(as_utc(info["lo"])), F.lit(as_utc(info["hi"])))
        )
        same = [new[c].eqNullSafe(stored[c]) for c in cols]
        new = new.join(stored, same, "left_anti")
    append_months(new, root, column, ts_col)
    return months


def with_event_month(df: DataFrame, ts_col: str = "timestamp", column: str = "month") -> DataFrame:
    """Add the calendar month of the event instant as the partition column."""
    return df.withColumn(column, month_key(ts_col))


def sink_range_partitioned(df: DataFrame, root: str, ts_col: str = "timestamp", column: str = "month") -> None:
    """Route facts to calendar-month partitions by event instant; missing partitions are created."""
    write_months(with_event_month(df, ts_col, column), root, column, sort_by=ts_col)


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Write to a database table in batches of ``batch_size`` rows.

    ``mode``: ``append``, ``replace`` (drop and recreate) or ``fail`` (error if the table exists).
    """
    modes = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=modes[mode], properties=dict(properties or {}))
