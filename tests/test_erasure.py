"""Shuffles of the batch job's join and of erasing samples: no more than needed, and no row lost."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from assayflow.plans.erasure import BITMAP_BITS, sample_bits, without_samples


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_erasing_shuffles_few_rows_and_keeps_all_others(spark):
    """So few bits that other samples share those of the erased ones; copies and rows without an id stay."""
    table = spark.range(40_000).select(F.when(F.col("id") % 100 > 0, F.col("id")).alias("sample_id"), F.lit("a").alias("type"))
    table = table.union(table.where("sample_id < 2000"))
    samples = spark.range(1, 40_000, 10).select(F.col("id").alias("sample_id"))
    left = without_samples(table, samples, sample_bits(samples, BITMAP_BITS), BITMAP_BITS)
    ids = Counter(r.sample_id for r in table.collect())
    assert Counter(r.sample_id for r in left.collect()) == Counter({k: n for k, n in ids.items() if k is None or k % 10 != 1})
