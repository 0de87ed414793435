"""Stored tables whose readers see each load whole or not at all, partitioned ones too.

A load writes its partitions into a folder of its own, ``load=<name>``, beside those of earlier loads. Then one small file under ``_published`` says which
folders make up the table: readers take the newest such file, so creating it switches all partitions at once. It also carries the
load's log rows, so that they can be written later if the load stops right after the switch. One writer per table; folders
that no longer count stay until whoever runs the store removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierload.sources.sinks import write_months
from tierload.sources.storage import file_system, list_partition_values

#: A load-log row: dataset, mark, rows, load instant as text.
LogRow = tuple[str, "str | None", int, str]


@dataclass(frozen=True)
class Publication:
    """The state of a table: for each partition value ('' without partitions) the folders with its rows."""

    number: int = 0
    load: str = ""
    parts: dict[str, list[str]] = field(default_factory=dict)
    log: list[LogRow] = field(default_factory=list)


def published(spark: SparkSession, root: str) -> Publication | None:
    """The newest state of a table, or None before the first load."""
    fs, folder = file_system(spark, f"{root}/_published")
    if not fs.exists(folder):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))
    if not names:
        return None
    stream = fs.open(file_system(spark, f"{root}/_published/{names[-1]}")[1])
    try:
        return Publication(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def publish(
    df: DataFrame,
    root: str,
    column: str | None = None,
    load: str | None = None,
    log: Sequence[LogRow] = (),
    sort_by: str | None = None,
    add: bool = False,
    before_switch: Callable[[], None] | None = None,
    grouped: bool = False,
) -> Publication:
    """Store ``df`` and switch readers to it.

    With ``column``, only the partitions present in ``df`` change: they are replaced, or with ``add`` gain its rows. Without it, the
    whole table is replaced. ``before_switch`` is called when all is written and nothing is visible yet. ``grouped`` is that of ``write_months``.
    """
    spark = df.sparkSession
    old = published(spark, root) or Publication()
    load = load or uuid.uuid4().hex[:12]
    path = f"{root}/load={load}"
    if column:
        write_months(df, path, column, sort_by, grouped)
        parts = dict(old.parts)
        for value in list_partition_values(spark, path, column):
            parts[value] = [*(parts.get(value, []) if add else []), f"load={load}/{column}={value}"]
    else:
        df.write.mode("overwrite").parquet(path)
        parts = {"": [f"load={load}"]}
    if before_switch is not None:
        before_switch()
    new = Publication(old.number + 1, load, parts, [*log])
    fs, draft = file_system(spark, f"{root}/_published/_{load}")
    stream = fs.create(draft, True)
    stream.write(bytearray(json.dumps(asdict(new)).encode()))
    stream.close()
    if not fs.rename(draft, file_system(spark, f"{root}/_published/{new.number:010d}.json")[1]):
        raise OSError(f"another load has published {root} at the same time")
    return new


def folder_files(spark: SparkSession, root: str) -> dict[str, list[tuple[str, int, int]]]:
    """The folders that make up a table now, each with the name, size and time of its files."""
    found = {}
    for folder in (f for folders in (published(spark, root) or Publication()).parts.values() for f in folders):
        fs, path = file_system(spark, f"{root}/{folder}")
        found[folder] = sorted((s.getPath().getName(), int(s.getLen()), int(s.getModificationTime())) for s in fs.listStatus(path))
    return found


def read_published(
    spark: SparkSession, root: str, schema: T.StructType, values: Collection[str] | None = None, folders: Collection[str] | None = None
) -> DataFrame:
    """The table's rows; without a load, an empty table.

    ``values`` limits them to those partition values. ``folders`` takes the place of the table's present folders, as when comparing with an earlier state.
    """
    if folders is None:
        parts = (published(spark, root) or Publication()).parts
        folders = [p for value, own in parts.items() if values is None or value in values for p in own]
    paths = [f"{root}/{p}" for p in folders]
    if not paths:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    return spark.read.schema(stored).option("basePath", root).parquet(*paths).select(*schema.fieldNames())
