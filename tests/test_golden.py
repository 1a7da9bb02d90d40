"""The whole batch job on a tiny hand-checked case, from CSV files to written outputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from assayflow.operators.joins import KeyViolationError
from assayflow.operators.profile import histograms, missing_profile
from assayflow.plans.extract import RawTables
from assayflow.plans.merge import Extracted, clean_frame, gate_keys, invalid_status_frame, joined_frame, orphan_frame
from assayflow.plans.search import agent_range_search_frame, latest_runs_frame, low_quality_samples_frame
from assayflow.plans.summaries import cohort_summary_frame
from assayflow.sources.files import scan_csv
from golden import PROJECTS_CSV, SAMPLES_CSV, write_exports

ID_TYPES = {"sample_id": "bigint", "subject_id": "bigint"}


def _raw(spark, paths) -> RawTables:
    return RawTables(scan_csv(spark, paths["projects"]), scan_csv(spark, paths["subjects"], ID_TYPES),
                     scan_csv(spark, paths["samples"], {"sample_id": "bigint"}))


def _extracted(spark, paths) -> Extracted:
    return Extracted.of(_raw(spark, paths))


def _ids(df) -> list[int]:
    return sorted(r["sample_id"] for r in df.select("sample_id").collect())


@pytest.fixture()
def exports(tmp_out):
    return write_exports(tmp_out)


def test_extract_counts(spark, exports):
    ex = _extracted(spark, exports)
    assert (ex.projects.count(), ex.registrations.count(), ex.results.count()) == (3, 7, 7)


def test_join_quarantine_and_merge(spark, exports):
    ex = _extracted(spark, exports)
    gate_keys(ex)
    joined = joined_frame(ex)
    assert _ids(joined) == [1, 2, 3, 4, 5, 6]
    assert _ids(orphan_frame(joined)) == [6]
    assert _ids(invalid_status_frame(joined)) == [2, 4]
    merged = clean_frame(joined)
    assert _ids(merged) == [1, 2, 3, 4, 5]
    managers = {r["sample_id"]: r["project_manager_name"] for r in merged.collect()}
    assert managers[1] == "ada "
    assert _ids(agent_range_search_frame(merged)) == [1]
    assert _ids(low_quality_samples_frame(merged)) == [2, 5]
    assert [r["sample_id"] for r in latest_runs_frame(merged, 3).orderBy("rank").collect()] == [2, 3, 1]


def test_missing_and_histogram(spark, exports):
    ex = _extracted(spark, exports)
    merged = clean_frame(joined_frame(ex))
    missing = {r["column"]: r["missing"] for r in missing_profile(merged).collect()}
    assert missing == {"fail_reason": 4, "cancer_detected": 1, "detection_value": 1, "sample_quality": 1,
                       "date_of_run": 1, "project_manager_name": 1}
    bins = {r["bin"]: r["count"] for r in histograms(merged, ["detection_value"]).collect()}
    assert bins == {0: 1, 1: 0, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 1, 9: 1}


def test_summary(spark, exports):
    merged = clean_frame(joined_frame(_extracted(spark, exports)))
    rows = [tuple(r)[1:] for r in cohort_summary_frame(merged).orderBy("position").collect()]
    assert rows == [
        ("Alder", "North", "North Cases", "P1", "S1", "CAS", 3, 2, 66.66666666666666, 0.2),
        ("Alder", "North", "North Controls", "P1", "S1", "CTL", 1, 0, 0.0, None),
        ("Birch", "North", "North Cases", "P2", "S1", "CAS", 1, 0, 0.0, 0.0),
    ]


def _with(text: str, old: str, new: str) -> str:
    assert old in text
    return text.replace(old, new)


def test_repeated_key_that_matches_nothing_still_fails(spark, tmp_out):
    samples = SAMPLES_CSV + "7,Yes,0.7,0.9,0.5,Finished,,2024-01-05\n"
    paths = write_exports(tmp_out, samples=samples)
    with pytest.raises(KeyViolationError):
        gate_keys(_extracted(spark, paths))


def test_numbers_spelled_differently_are_conflicting_rows(spark, tmp_out):
    # Measures are compared as delivered text, so 0.90 and 0.9 are two different rows.
    samples = SAMPLES_CSV + "1,Yes,0.8,0.90,0.5,Finished,,2024-01-05\n"
    paths = write_exports(tmp_out, samples=samples)
    with pytest.raises(KeyViolationError):
        gate_keys(_extracted(spark, paths))


def test_two_projects_sharing_a_key_fail(spark, tmp_out):
    projects = PROJECTS_CSV + "Other,P1,North,S1,North Cases,CAS,Flu,kim\n"
    paths = write_exports(tmp_out, projects=projects)
    with pytest.raises(KeyViolationError):
        gate_keys(_extracted(spark, paths))
