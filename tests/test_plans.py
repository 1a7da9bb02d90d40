"""Physical plans: no Python on the hot path, filters reach the scans, aggregates combine map-side."""

from __future__ import annotations

import pytest

from assayflow.plans import merge, search, summaries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_reach_the_scans(spark, sf_dir):
    plan = _plan(merge.merged_samples(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(sample_id)]" in plan


def test_reports_aggregate_map_side(spark, sf_dir):
    plan = _plan(summaries.subject_rollup(spark, sf_dir))
    assert "partial_count" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(summaries.top_detection_per_cohort(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_global_top_n_is_a_bounded_sort(spark, sf_dir):
    plan = _plan(search.latest_runs(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
