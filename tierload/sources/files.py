"""Scans: raw CSV by header name, Parquet or CSV by file name, partition-pruned month reads, absent-as-empty."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tierload.functions.text import null_tokens_to_null


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or (name is None and "PATH_NOT_FOUND" in str(err))


def whole_number(c: Column) -> Column:
    """Text such as ``1`` or ``1.0`` to a BIGINT; a fractional or non-numeric value gives null.

    Writers that go through floating point print ids as ``1.0``, which a plain integer cast refuses.
    """
    d = c.try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.cast("bigint"))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """All columns as text, bound by header name; doubled quotes are escapes inside quoted values.

    Nothing between two commas is null; a quoted empty value is an empty string.
    ``multi_line`` accepts newlines inside quoted values, at the cost of one task per file.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("nullValue", "\0")  # by default, quoted empty values would be null too
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def cast_by_name(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Null tokens to null, then cast listed columns by name; integers go through ``whole_number``."""
    cols = []
    for name in df.columns:
        c = null_tokens_to_null(F.col(name))
        t = types.get(name, T.StringType())
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType)):
            c = whole_number(c).cast(t)
        elif not isinstance(t, T.StringType):
            c = c.cast(t)
        cols.append(c.alias(name))
    return df.select(*cols)


def scan_csv(
    spark: SparkSession, path: str, types: Mapping[str, T.DataType] | None = None, multi_line: bool = True
) -> DataFrame:
    """Parse a raw CSV source by header name into typed rows, null tokens mapped to null."""
    return cast_by_name(read_csv_text(spark, path, multi_line), dict(types or {}))


def scan_by_extension(spark: SparkSession, path: str, types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Parquet when the name ends in ``.parquet``, otherwise CSV with a header cast to ``types``."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return scan_csv(spark, path, types, multi_line=False)


def scan_or_empty(
    spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a table, or an empty table with ``schema`` when the path does not exist.

    Only a missing path counts as empty; any other read error propagates.
    """
    reader = spark.read.schema(schema).format(fmt)
    if base_path:
        reader = reader.option("basePath", base_path)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def scan_month_partitions(
    spark: SparkSession, root: str, months: Sequence[str], schema: T.StructType, column: str = "month"
) -> DataFrame:
    """Only the listed months of a month-partitioned table; absent months are skipped.

    Raises ``FileNotFoundError`` when none of the listed months exists. Only the listed partition
    folders are listed and read, so the cost does not grow with the number of stored months.
    """
    from tierload.sources.storage import path_exists

    paths = {m: f"{root.rstrip('/')}/{column}={m}" for m in months}
    present = [m for m in months if path_exists(spark, paths[m])]
    if not present:
        raise FileNotFoundError(f"none of the months {list(months)} exists under {root}")
    return spark.read.schema(schema).option("basePath", root).parquet(*[paths[m] for m in present])


def ingest_sources(
    spark: SparkSession, sources: Mapping[str, str], reader=None
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Read every named source; one that cannot be read is reported and the others still load.

    Every source is read through once, as damage inside a file shows only then. Returns the frames
    that loaded and the error text of each that did not.
    """
    reader = reader or (lambda p: read_csv_text(spark, p, multi_line=True))
    frames, failures = {}, {}
    for name, path in sources.items():
        try:
            frame = reader(path)
            frame.write.format("noop").mode("overwrite").save()
            frames[name] = frame
        except (PySparkException, Py4JJavaError) as err:
            failures[name] = str(err).splitlines()[0]
    return frames, failures
