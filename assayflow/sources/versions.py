"""Tables kept as numbered versions, so that a reader always finds a whole one.

A write goes to a new ``version=<n>`` folder of the table; it counts once Spark has marked it
complete.  A write that fails leaves the version before it in force.  Nothing is deleted:
the table's owner retires old versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayflow.sources.paths import child_names, exists

_PREFIX = "version="


def _numbers(spark: SparkSession, root: str) -> list[int]:
    names = (n.removeprefix(_PREFIX) for n in child_names(spark, root) if n.startswith(_PREFIX))
    return sorted((int(n) for n in names if n.isdecimal()), reverse=True)


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    for number in _numbers(spark, root):
        if exists(spark, f"{root}/{_PREFIX}{number}/_SUCCESS"):
            return spark.read.parquet(f"{root}/{_PREFIX}{number}")
    raise FileNotFoundError(f"no complete version of a table at {root}")


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df``, which may read the present version, as the next one; returns it."""
    number = max(_numbers(df.sparkSession, root), default=0) + 1
    df.write.parquet(f"{root}/{_PREFIX}{number}")
    return df.sparkSession.read.parquet(f"{root}/{_PREFIX}{number}")
