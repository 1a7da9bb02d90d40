"""The cohort summary kept from the feed: samples registered after their delivery, and restarts."""

import datetime as dt
import os

from assayflow.plans.extract import PROJECT_COLUMNS, REGISTRATION_COLUMNS
from assayflow.plans.merge import Extracted
from assayflow.streaming.feed import FEED_SCHEMA
from assayflow.streaming.jobs import StreamPaths, run_cohort_summary


def extracts(spark, samples):
    """One cohort (made up), with these samples registered."""
    key = {"project_code": "P", "study_code": "S", "study_cohort_code": "C", "project_name": "p", "study_name": "s", "study_cohort_name": "c"}
    projects = spark.createDataFrame([tuple(key.get(c) for c in PROJECT_COLUMNS)], ", ".join(f"{c} string" for c in PROJECT_COLUMNS))
    schema = ", ".join(f"{c} {'long' if c.endswith('_id') else 'string'}" for c in REGISTRATION_COLUMNS)
    rows = [key | {"sample_id": s, "subject_id": s, "type": "plasma"} for s in samples]
    return Extracted(projects, spark.createDataFrame([tuple(r.get(c) for c in REGISTRATION_COLUMNS) for r in rows], schema), None)


def deliver(spark, folder, name, *rows):
    at = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    made = [{"delivery_id": i, "delivered_at": at(i), "sample_id": s, "sample_status": status, "detection_value": "0.5"} for i, s, status in rows]
    staged = os.path.join(os.path.dirname(folder), name)
    spark.createDataFrame([tuple(r.get(c) for c in FEED_SCHEMA.fieldNames()) for r in made], FEED_SCHEMA).coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def test_late_registrations_count_from_the_next_run(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), StreamPaths(str(tmp_path / "out"))
    counts = lambda table: [(r.samples_detected, r.sample_with_status_finished) for r in table.collect()]
    deliver(spark, feed, "first", (1, 1, "Finished"), (2, 2, "Running"), (3, 3, "Finished"))
    assert counts(run_cohort_summary(spark, feed, extracts(spark, [1, 2]), paths)) == [(2, 1)]
    assert counts(run_cohort_summary(spark, feed, extracts(spark, [1, 2, 3]), paths)) == [(3, 2)]
    deliver(spark, feed, "second", (4, 2, "Finished"))
    assert counts(run_cohort_summary(spark, feed, extracts(spark, [1, 2, 3]), paths)) == [(3, 3)]
