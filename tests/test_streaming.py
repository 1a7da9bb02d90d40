"""Streaming jobs: copies count once across micro-batches, and a stop and restart changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from assayflow.streaming.feed import FEED_SCHEMA
from assayflow.streaming.jobs import (
    StreamOptions,
    StreamPaths,
    run_hourly_status_counts,
    run_ingest,
    run_latest_results,
    run_quarantine,
)


def _t(hours: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


# Made-up feed messages: re-runs, corrections, copies in later files, an older version
# arriving late, null and non-positive sample ids, tokens and junk measures.
FILES = [
    [
        (1, _t(0), "lab-a/run_1.csv", 10, "Yes", "0.5", "0.9", "0.5", "Finished", None, "2024-12-31"),
        (2, _t(0.5), "lab-a/run_1.csv", 11, "No", "n.d.", "0.8", "0.5", "finished", None, "2024-12-31"),
        (3, _t(1), "lab-b/run_2.csv", None, "Yes", "1.2", "0.9", "abc", "Failed", "x", "2024-12-30"),
    ],
    [
        (1, _t(0), "lab-a/run_1.csv", 10, "Yes", "0.5", "0.9", "0.5", "Finished", None, "2024-12-31"),
        (4, _t(5), "lab-a/run_3.csv", 10, "No", "0.4", "0.9", "0.5", "Running", None, "2025-01-01"),
        (5, _t(5), "lab-b/run_4.csv", 0, "yes", "NA", "1.5", "0.5", "Unknown", None, "2025-01-01"),
    ],
    [
        (6, _t(3), "lab-a/run_5.csv", 10, "Yes", "0.7", "0.9", "0.5", "Failed", "late", "2025-01-01"),
        (4, _t(5), "lab-a/run_3.csv", 10, "No", "0.4", "0.9", "0.5", "Running", None, "2025-01-01"),
        (7, _t(5), "lab-a/run_6.csv", 11, "No", "0.3", "0.9", "0.5", "Finished", None, "2025-01-02"),
    ],
]


def _write_files(spark, folder: str, files) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part_{i}"))


def _feed_folder(spark, root: str, files) -> str:
    staged = os.path.join(root, "staged")
    _write_files(spark, staged, files)
    feed = os.path.join(root, "feed")
    os.makedirs(feed, exist_ok=True)
    return staged, feed


def _publish(staged: str, feed: str, index: int) -> None:
    src = os.path.join(staged, f"part_{index}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(feed, f"{index}-{name}"))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("job, cols", [
    (run_ingest, ("delivery_id", "sample_id", "sample_status")),
    (run_latest_results, ("sample_id", "delivery_id", "versions", "detection_value")),
    (run_hourly_status_counts, ("window_start", "sample_status", "deliveries")),
    (run_quarantine, ("delivery_id", "quarantined")),
])
def test_restart_gives_the_same_final_table(spark, tmp_out, job, cols):
    staged, feed = _feed_folder(spark, tmp_out, FILES)
    options = StreamOptions(max_files_per_trigger=1)
    for i in range(len(FILES)):
        _publish(staged, feed, i)
    once = job(spark, feed, StreamPaths(os.path.join(tmp_out, "once")), options)

    staged2, feed2 = staged, os.path.join(tmp_out, "feed2")
    os.makedirs(feed2)
    paths = StreamPaths(os.path.join(tmp_out, "restarted"))
    _publish(staged2, feed2, 0)
    job(spark, feed2, paths, options)
    _publish(staged2, feed2, 1)
    job(spark, feed2, paths, options)
    _publish(staged2, feed2, 2)
    restarted = job(spark, feed2, paths, options)
    assert _rows(once, *cols) == _rows(restarted, *cols)


def test_ingest_keeps_each_message_once(spark, tmp_out):
    staged, feed = _feed_folder(spark, tmp_out, FILES)
    for i in range(len(FILES)):
        _publish(staged, feed, i)
    out = run_ingest(spark, feed, StreamPaths(os.path.join(tmp_out, "j")), StreamOptions(max_files_per_trigger=1))
    assert sorted(r["delivery_id"] for r in out.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_latest_version_wins_and_old_versions_never_replace_it(spark, tmp_out):
    staged, feed = _feed_folder(spark, tmp_out, FILES)
    for i in range(len(FILES)):
        _publish(staged, feed, i)
    out = run_latest_results(spark, feed, StreamPaths(os.path.join(tmp_out, "j")), StreamOptions(1))
    got = {r["sample_id"]: (r["delivery_id"], r["versions"], r["detection_value"]) for r in out.collect()}
    # Sample 10: deliveries 1 (t0), 6 (t3, arrives last) and 4 (t5): 4 stays current.
    assert got[10] == (4, 3, "0.4")
    assert got[11] == (7, 2, "0.3")
    assert got[0] == (5, 1, None)
    assert None not in got


def test_quarantine_rules(spark, tmp_out):
    staged, feed = _feed_folder(spark, tmp_out, FILES)
    for i in range(len(FILES)):
        _publish(staged, feed, i)
    out = run_quarantine(spark, feed, StreamPaths(os.path.join(tmp_out, "j")), StreamOptions(1))
    got = {r["delivery_id"]: list(r["failed_rules"]) for r in out.collect()}
    assert got[1] == [] and got[2] == []
    assert got[3] == ["detection_value_out_of_range", "sample_id_null", "threshold_null"]
    assert got[5] == ["cancer_detected_not_allowed", "sample_id_not_positive", "sample_quality_out_of_range"]


def test_stream_scoring_scores_each_delivery_once(spark, tmp_out):
    from assayflow.operators.isolation_forest import fit_and_score
    from assayflow.streaming.jobs import run_anomaly_scoring

    # Made-up merged rows to fit on: ids, measures and subjects.
    merged = spark.createDataFrame(
        [(i, 0.1 + (i % 7) / 10, 0.9, 0.5, 100 + i % 5) for i in range(1, 400)],
        "sample_id long, detection_value double, sample_quality double, "
        "sample_quality_minimum_threshold double, subject_id long",
    )
    forest, _ = fit_and_score(merged, "sample_id")
    registrations = spark.createDataFrame([(10, 1), (11, 2)], "sample_id long, subject_id long")
    staged, feed = _feed_folder(spark, tmp_out, FILES)
    for i in range(len(FILES)):
        _publish(staged, feed, i)
    out = run_anomaly_scoring(spark, feed, forest, registrations, StreamPaths(os.path.join(tmp_out, "j")),
                              StreamOptions(1))
    rows = out.collect()
    assert sorted(r["delivery_id"] for r in rows) == [1, 2, 3, 4, 5, 6, 7]
    assert all(0 < r["score"] <= 1 for r in rows)
    assert {r["delivery_id"]: r["sample_id"] for r in rows}[4] == 10
    assert set(out.columns) == {"delivery_id", "score", "sample_id", "is_anomaly"}


def test_message_far_older_than_the_newest_one_survives(spark, tmp_out):
    old = [(8, _t(-80_000), "lab-a/run_0.csv", 12, "No", "0.3", "0.9", "0.5", "Finished", None, "2015-01-02")]
    files = [*FILES, old]
    staged, feed = _feed_folder(spark, tmp_out, files)
    seen = set()
    for i in range(len(files)):
        _publish(staged, feed, i)
        seen |= {row[0] for row in files[i]}
        out = run_ingest(spark, feed, StreamPaths(os.path.join(tmp_out, "j")), StreamOptions(1))
        assert {r["delivery_id"] for r in out.collect()} == seen
