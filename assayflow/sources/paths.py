"""Path checks through Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is an existing file (not a folder)."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under folder ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself made in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
