"""High-water marks stored in the load log, and the strict filter they drive.

The mark of a dataset is the greatest stored ``max_value`` that reads as a
date-time. Rows at or before it are treated as already loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tierload.functions.time import parse_mark
from tierload.specs import as_utc


def latest_marks(log: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """One row per requested dataset: its greatest readable mark (``timestamp_ntz``) or null.

    Names compare exactly; user ids and texts such as ``n/a`` never read as marks.
    """
    spark = log.sparkSession
    wanted = spark.createDataFrame([(d,) for d in datasets], "dataset_name string")
    marks = (
        log.where(F.col("dataset_name").isin(*datasets))
        .groupBy("dataset_name")
        .agg(F.max(parse_mark("max_value")).alias("mark"))
    )
    return wanted.join(marks, "dataset_name", "left")


def latest_mark(log: DataFrame, dataset: str) -> datetime | None:
    """The mark of one dataset as an aware UTC datetime, or ``None`` when nothing is stored."""
    row = (
        log.where(F.col("dataset_name") == dataset)
        .agg(F.max(parse_mark("max_value")).alias("mark"))
        .first()
    )
    return None if row is None or row["mark"] is None else as_utc(row["mark"])


def watermark_filter(df: DataFrame, ts_col: str | Column, mark: datetime | None) -> DataFrame:
    """Keep rows strictly newer than the mark; ties and late rows drop. No mark, no filter."""
    if mark is None:
        return df
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return df.where(ts > F.lit(as_utc(mark)))


def log_row(
    spark: SparkSession, dataset: str, max_value: str | None, records: int, processing_time: datetime
) -> DataFrame:
    """One load-log row."""
    from tierload.specs import LOAD_LOG_SCHEMA

    naive = processing_time.replace(tzinfo=None) if processing_time.tzinfo is None else as_utc(processing_time).replace(tzinfo=None)
    return spark.createDataFrame([(dataset, max_value, int(records), naive)], LOAD_LOG_SCHEMA)
