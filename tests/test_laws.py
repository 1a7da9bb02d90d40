"""Approximate queries keep their promised error bounds against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np

from assayflow.plans import summaries
from assayflow.plans.merge import merged_table


def _within_rank_window(values: np.ndarray, q: float, got: float, floor_ceil: bool) -> bool:
    n = len(values)
    ordered = np.sort(values)
    lo_rank = math.floor((q - 0.01) * n) if floor_ceil else (q - 0.01) * n
    hi_rank = math.ceil((q + 0.01) * n) if floor_ceil else (q + 0.01) * n
    lo_rank = min(max(int(math.floor(lo_rank)), 1), n)
    hi_rank = min(max(int(math.ceil(hi_rank)), 1), n)
    return ordered[lo_rank - 1] <= got <= ordered[hi_rank - 1]


def test_approx_quantiles_stay_within_rank_window(spark, sf_dir):
    merged = merged_table(spark, sf_dir).select("project_code", "study_code", "study_cohort_code",
                                                "detection_value").toPandas()
    got = summaries.approx_detection_quantiles_by_cohort(spark, sf_dir).toPandas()
    present = merged.dropna(subset=["detection_value"])
    groups = dict(tuple(present.groupby(["project_code", "study_code", "study_cohort_code"])))
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[(row.project_code, row.study_code, row.study_cohort_code)]["detection_value"].to_numpy()
        assert row.n == len(values)
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            assert value in set(values)
            assert _within_rank_window(values, q, value, True)


def test_approx_distinct_subjects_within_five_percent(spark, sf_dir):
    merged = merged_table(spark, sf_dir).select("project_code", "study_code", "study_cohort_code",
                                                "subject_id").toPandas()
    exact = merged.groupby(["project_code", "study_code", "study_cohort_code"]).agg(
        exact_samples=("subject_id", "size"), subjects=("subject_id", "nunique"))
    got = summaries.approx_distinct_subjects_by_cohort(spark, sf_dir).toPandas().set_index(
        ["project_code", "study_code", "study_cohort_code"])
    joined = exact.join(got, how="outer")
    assert (joined["samples"] == joined["exact_samples"]).all()
    for row in joined.itertuples():
        lo, hi = math.floor(row.subjects * 0.95), math.ceil(row.subjects * 1.05)
        assert lo <= row.subjects_approx <= hi
        if row.subjects == 1:
            assert row.subjects_approx == 1
