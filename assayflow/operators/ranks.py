"""Running totals over ordered values, for exact ranks in groups of any size.

Rows are counted per distinct value first, and the values are dealt into ranges.  Totals add up within
a range and over the ranges, so neither a task nor an aggregation buffer holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayflow.session import checkpoint_root


def running_totals(df: DataFrame, groups: Sequence[str], value: str, sums: Mapping[str, Column]) -> DataFrame:
    """One row per group and distinct ``value`` with each of ``sums``, an aggregate that adds up.

    For each sum ``x``, ``x_below`` is its total over the group's smaller values and ``x_all`` that of
    the whole group.  NULL groups are groups like any other; ``value`` must not be NULL.
    """
    checkpoint_root(df.sparkSession)
    counted = df.groupBy(*groups, value).agg(*(s.alias(x) for x, s in sums.items())).checkpoint()
    ranged = counted.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(*(f"_of_{g}" for g in groups))
    earlier = whole.orderBy("_of_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy(*(F.col(g).alias(f"_of_{g}") for g in groups), F.col("_range").alias("_of_range"))
        .agg(*(F.sum(x).alias(x) for x in sums))
        .select(*(f"_of_{g}" for g in groups), "_of_range", *(F.sum(x).over(whole).alias(f"{x}_all") for x in sums),
                *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"_earlier_{x}") for x in sums))
    )
    smaller = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    here = reduce(and_, (F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups), F.col("_range") == F.col("_of_range"))
    return (
        ranged.withColumns({f"_lower_{x}": F.coalesce(F.sum(x).over(smaller), F.lit(0)) for x in sums}).join(totals, here)
        .select(*groups, value, *sums, *((F.col(f"_earlier_{x}") + F.col(f"_lower_{x}")).alias(f"{x}_below") for x in sums),
                *(f"{x}_all" for x in sums))
    )
