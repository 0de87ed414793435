"""The load log: an append-only table of the high-water marks of earlier loads.

Each append writes new files next to the old ones; nothing is rewritten, so
history cannot be lost by a failed or concurrent update. One writer per log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierload.operators.watermark import log_row
from tierload.sources.files import scan_or_empty
from tierload.specs import LOAD_LOG_SCHEMA, UTC


def watermark_read(spark: SparkSession, path: str) -> DataFrame:
    """The stored log, or an empty log with its four columns when the path does not exist."""
    return scan_or_empty(spark, path, LOAD_LOG_SCHEMA)


def watermark_append(
    spark: SparkSession, path: str, dataset: str, max_value: str | None, records: int, processing_time: datetime
) -> None:
    """Add one row after a successful non-empty load; earlier rows stay. Empty loads add nothing."""
    if records <= 0:
        return
    log_row(spark, dataset, max_value, records, processing_time).coalesce(1).write.mode("append").parquet(path)


def seed_log(log: DataFrame, path: str) -> None:
    """Start a log at ``path`` from existing rows (for example a log carried over from another store)."""
    log.select(*LOAD_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def append_log_rows(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    """Append several ``(dataset, max_value, records, processing_time)`` rows in one write, in order."""
    if not rows:
        return
    naive = [(d, v, int(n), t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t) for d, v, n, t in rows]
    spark.createDataFrame(naive, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
