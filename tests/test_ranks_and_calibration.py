"""Exact ranks of large groups, the call model against plain pooling, and a replay that ends."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayflow.operators.profile import box_stats
from assayflow.plans.calibration import call_probability_frame


def test_box_stats_equal_percentiles_on_distinct_values(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 5 == 0, "small").otherwise("large").alias("g"),
        F.when(F.col("id") % 1000 != 3, F.pow(F.rand(5) * 10, 3)).alias("x"))
    df = df.checkpoint()
    got = {r["g"]: r for r in box_stats(df, "x", "g").collect()}
    values = df.where("x is not null").groupBy("g").agg(F.collect_list("x").alias("x")).collect()
    assert len(got) == len(values) == 3
    for r in values:
        x, box = np.sort(r["x"]), got[r["g"]]
        q1, median, q3 = np.percentile(x, [25, 50, 75])
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        assert box["n"] == len(x) and box["outliers"] == len(x) - len(inside)
        assert [box[c] for c in ("q1", "median", "q3", "whisker_low", "whisker_high")] == pytest.approx([q1, median, q3, inside[0], inside[-1]])


def _pooled(points):
    """Adjacent violators pooled by a plain loop: (value, fitted) in order."""
    by_value, blocks = defaultdict(list), []
    for x, y in points:
        by_value[x].append(y)
    for x in sorted(by_value):
        blocks.append([sum(by_value[x]), len(by_value[x]), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            y, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + y, blocks[-1][1] + n, blocks[-1][2] + xs]
    return zip(*((x, s / n) for s, n, xs in blocks for x in xs), strict=True)


def test_call_probability_matches_plain_pooling(spark):
    random = np.random.default_rng(4)
    x = random.integers(0, 60, 400) / 50  # many equal values, some above 1
    calls = np.where(random.random(400) < x, "Yes", "No")
    rows = [(i, str(c), float(v)) for i, (c, v) in enumerate(zip(calls, x, strict=True))]
    asked = [(1000, None, 0.505), (1001, "yes", -3.0), (1002, "Y", 9.0), (1003, "No ", 0.2), (1004, None, None)]
    table = spark.createDataFrame(rows + asked, "sample_id long, cancer_detected string, detection_value double")
    got = {r["sample_id"]: r["probability"] for r in call_probability_frame(table).collect()}
    at, fitted = _pooled([(v, c == "Yes") for _, c, v in rows])
    assert got == pytest.approx({i: np.interp(v, at, fitted) for i, _, v in asked if v is not None})
    unknown = call_probability_frame(table.where("sample_id >= 1000"))
    assert [r["probability"] for r in unknown.collect()] == [None] * 4
