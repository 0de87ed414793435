"""Helpers shared by the corpus operators: table access, working folders and bounded word caches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.session import new_work_dir

#: Rows handed to Python at once; texts can be long, so batches stay well below Spark's default of 10,000 rows.
ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table, read with Arrow batches small enough for long texts."""
    small_batches(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Bound the rows per Arrow batch, and with them the memory of a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def store(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    It cuts lineage: a lost executor never causes the steps before it to run again.
    """
    path = new_work_dir(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def different_texts() -> Column:
    """About how many different texts there are; copies do not add to it."""
    return F.approx_count_distinct(F.coalesce("text", F.lit("")), 0.02)


def in_share(share: Column) -> Column:
    """Whether a row's text belongs to a share (0 to 1) of all different texts, chosen by hash. All copies of a text are treated alike."""
    return F.xxhash64("text") / F.lit(2.0**64) + 0.5 <= share


def sample_texts(rows: DataFrame, max_rows: int) -> DataFrame:
    """Those of ``rows`` that hold one of about ``max_rows`` different texts, with all copies."""
    return rows.where(in_share(F.lit(max_rows / max(1, rows.agg(different_texts()).first()[0]))))


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows from the driver as a table. They go by way of Arrow, as a plain list would be read by Python workers of its own."""
    fields = arrow_schema(schema)
    columns = [*zip(*rows)] or [()] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(c, type=f.type) for c, f in zip(columns, fields)], schema=fields))


def map_rows(df: DataFrame, fn: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``fn(*columns) -> iterator of output columns`` to each Arrow batch; every column is a Python list or NumPy array."""
    names = df.columns
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out in fn(*(batch.column(n).to_pylist() for n in names)):
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(out, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


class WordTable(dict):
    """A memo of ``fn(word)`` that starts afresh at ``limit`` words, so that a worker's memory stays bounded.

    A worker process serves one step after another. A table that starts to fill empties those of other modules, so memos of
    finished steps do not add up.
    """

    filled: list[WordTable] = []

    def __init__(self, fn: Callable, limit: int = 300_000):
        super().__init__()
        self.fn, self.limit = fn, limit

    def __missing__(self, word):
        if not self:
            self._replace_others()
        elif len(self) >= self.limit:
            self.clear()
        value = self[word] = self.fn(word)
        return value

    def _replace_others(self) -> None:
        for table in WordTable.filled:
            if table.fn.__module__ != self.fn.__module__:
                table.clear()
        WordTable.filled = [*(t for t in WordTable.filled if t and t is not self), self]
