"""Cut-offs against all pairs, result periods, inferred types, and matches that arrive in any order."""

import datetime as dt
import os

from assayflow.operators.profile import histogram
from assayflow.plans.cutoffs import detection_cutoff_frame
from assayflow.plans.history import result_history_frame
from assayflow.sources.inference import column_types, with_inferred_types
from assayflow.streaming.feed import FEED_SCHEMA


def add_file(folder, name, df):
    """Put the rows into one more Parquet file of a folder that a stream reads."""
    staged = f"{folder}-{name}"
    df.coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def deliveries(spark, *rows):
    """Made-up deliveries (delivery_id, day, sample_id, status)."""
    made = [{"delivery_id": i, "delivered_at": dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), "sample_id": s, "sample_status": status}
            for i, day, s, status in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in FEED_SCHEMA.fieldNames()) for r in made], FEED_SCHEMA)


def test_cutoffs_equal_a_count_of_all_pairs(spark):
    rows = [("a", v / 10, call) for v, call in ((1, "No"), (2, "No"), (2, "Yes"), (3, "No"), (4, "Yes"), (4, "No"), (7, "Yes"))]
    rows += [(None, 0.5, "Yes"), (None, None, "No"), (None, 0.1, "maybe")]
    found = {r.disease_name: r for r in detection_cutoff_frame(
        spark.createDataFrame(rows, "disease_name string, detection_value double, cancer_detected string")).collect()}
    yes, no = ([v for d, v, c in rows if d == "a" and c == call] for call in ("Yes", "No"))
    auc = sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))
    merit = lambda c: sum(y >= c for y in yes) * len(no) + sum(n < c for n in no) * len(yes)
    best = min(yes + no, key=lambda c: (-merit(c), c))
    assert abs(found["a"].auc - auc) < 1e-12 and found["a"].best_cutoff == best
    assert found[None][1:] == (1, 0, None, None, None, None)


def test_unchanged_results_prolong_their_period(spark):
    history = result_history_frame(deliveries(
        spark, (1, 1, 7, "Running"), (2, 2, 7, "Running"), (3, 3, 7, "Failed"), (4, 3, 7, "Finished"), (5, 5, 7, "NA"), (6, 1, None, "Failed")))
    periods = [(r.version, r.delivery_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.sample_status) for r in history.orderBy("version").collect()]
    assert periods == [(1, 1, 1, 3, "Running"), (2, 4, 3, 5, "Finished"), (3, 5, 5, None, None)]


def test_one_junk_value_makes_a_column_text(spark):
    df = spark.createDataFrame([("1", "0.5", "1", None), (" 2 ", "3", "x", None)], "a string, b string, c string, d string")
    assert [r.inferred_type for r in column_types(df).collect()] == ["long", "double", "string", "double"]
    typed = with_inferred_types(df)
    assert typed.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string"), ("d", "double")]
    assert sum(r["count"] for r in histogram(typed, "b").collect()) == 2
    assert {r["value"]: r["rows"] for r in histogram(typed, "c").collect()} == {"1": 1, "x": 1}
