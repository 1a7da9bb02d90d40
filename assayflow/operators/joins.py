"""Equi-joins with declared key cardinality.

The sample-tracking tables meet in two joins: results 1:1 with registrations on the
sample identifier, then many registrations to one registry row on the cohort key.  A side
declared unique must not repeat a key, even a key that matches nothing on the other side;
:func:`key_violations` reports such keys as rows so that a job can gate on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """A side declared unique repeats a key."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row of ``df``, with ``copies`` = number of rows.

    A grouped count with map-side combine: each task pre-counts its keys, so a hot key costs
    one partial row per task, not a third of the table in one task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows are not all equal, found without deduplicating first.

    Rows sharing a key are all equal exactly when the smallest and the largest of them (as
    structs, NULL-safe) are equal, so one grouped ``min``/``max`` with map-side combine finds
    the keys that would repeat after whole-row deduplication.  Each task keeps two rows per
    key, however often a key occurs.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .filter(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(*keys)
    )


UNIQUE_FLAG = "_rows_agree"


def rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, plus ``_rows_agree``: whether all of the key's rows are equal.

    Where they agree, the row is exactly what whole-row deduplication would keep, so this
    one aggregation on the join key replaces deduplicating (a shuffle on every column)
    followed by the shuffle of the join: the result is already partitioned for a join on
    ``keys``.  ``min``/``max`` combine map-side, two rows per key and task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    grouped = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.select(
        *keys, *[F.col(f"_lo.{c}").alias(c) for c in others],
        F.col("_lo").eqNullSafe(F.col("_hi")).alias(UNIQUE_FLAG),
    )


def assert_unique(df: DataFrame, keys: Sequence[str], side: str) -> None:
    """Raise KeyViolationError if ``keys`` repeat in ``df`` (one job, stops at the first hit)."""
    hit = key_violations(df, keys).limit(1).collect()
    if hit:
        row = hit[0].asDict()
        raise KeyViolationError(f"{side}: key {[row[k] for k in keys]} occurs {row['copies']} times")


def join_one_to_one(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on ``on``; unmatched rows of either side vanish.

    Uniqueness of both sides is a separate gate (:func:`assert_unique`); the join itself is a
    shuffle (sort-merge) join that adaptive execution may split where a key is skewed.
    """
    return left.join(right, list(on), "inner")


def join_many_to_one(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of a lookup table on ``on``: every left row kept, at most one match each.

    Spark broadcasts the right side when its size in bytes, estimated or measured by adaptive
    execution, is below the broadcast threshold, and joins by shuffle otherwise.
    """
    return left.join(right, list(on), "left")
