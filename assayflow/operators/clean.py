"""Row-level cleaning: whole-row deduplication, dropping rows with missing keys, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column (NULL equals NULL).

    Spark plans this as a hash aggregate on all columns with map-side combine, so copies
    collapse before the shuffle.
    """
    return df.dropDuplicates()


def drop_null_keys(df: DataFrame, subset: Sequence[str] | None) -> DataFrame:
    """Drop rows missing any of ``subset``; with no subset nothing is dropped."""
    if not subset:
        return df
    present = F.col(subset[0]).isNotNull()
    for name in subset[1:]:
        present = present & F.col(name).isNotNull()
    return df.filter(present)


def flag_equals(col: Column | str, value: str) -> Column:
    """Boolean flag: True exactly when the column equals ``value``; NULL gives False."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(value))
