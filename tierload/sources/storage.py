"""File-system helpers over Hadoop's FileSystem API, so they work on any cluster store Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (one metadata call)."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run (staging); never called on user paths."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``root`` (metadata only)."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def partition_files(spark: SparkSession, root: str, column: str, value: str) -> list[tuple[str, int]]:
    """``(file name, modification time)`` of the data files in one partition folder."""
    fs, p = file_system(spark, f"{root}/{column}={value}")
    if not fs.exists(p):
        return []
    return sorted(
        (s.getPath().getName(), int(s.getModificationTime()))
        for s in fs.listStatus(p)
        if s.isFile() and not s.getPath().getName().startswith((".", "_"))
    )
