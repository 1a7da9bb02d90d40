"""Operator laws and edge cases on small rows built by the tests (odd rows included)."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayflow.functions.headers import clean_column_name, normalize_columns
from assayflow.functions.missing import MISSING_TOKENS, null_tokens
from assayflow.functions.parsing import parse_decimal, parse_run_date
from assayflow.operators.clean import dedupe_rows
from assayflow.operators.profile import box_stats, histograms, surplus_copies, value_counts
from assayflow.operators.search import InvalidPredicateError, search_rows
from assayflow.plans.merge import merged_table
from assayflow.plans.search import preview_records_frame, store_for_search
from assayflow.sources.files import load_dataset, scan_csv, sink_csv


@given(st.text(max_size=30))
@settings(max_examples=300, deadline=None)
def test_clean_column_name_is_idempotent(name):
    once = clean_column_name(name)
    assert clean_column_name(once) == once


@pytest.mark.parametrize("raw, clean", [
    ("Sample Quality (0-1)", "sample_quality"),
    ("Date of Run (YYYY-MM-DD)", "date_of_run"),
    ("Date (a)-of--Run (b)", "date_of_run"),
    ("  Cancer Detected (Yes/No) ", "cancer_detected"),
    ("sample_id", "sample_id"),
    ("Zürich Größe", "zürich_größe"),
])
def test_clean_column_name_examples(raw, clean):
    assert clean_column_name(raw) == clean


def test_normalize_columns_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_tokens_become_null_and_other_text_survives(spark):
    values = list(MISSING_TOKENS) + ["na", "Null ", " NA", "plasma ", "Ñandú", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    out = [r["t"] for r in null_tokens(df).collect()]
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == ["na", "Null ", " NA", "plasma ", "Ñandú", None]


@pytest.mark.parametrize("text, value", [
    ("0.5", 0.5), (" 0.5 ", 0.5), ("\t0.25\n", 0.25), (" 0.125", 0.125), ("1e-3", 0.001), ("+.5", 0.5),
    ("1.", 1.0), ("-0.01", -0.01), ("n.d.", None), ("<0.001", None), ("0,412", None), ("ERR", None),
    ("NaN", None), ("Infinity", None), ("0x1p3", None), ("1d", None), ("", None), (None, None),
])
def test_parse_decimal(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t").alias("v")).first()["v"]
    assert got == value


@pytest.mark.parametrize("text, iso", [
    ("2024-03-18", "2024-03-18T00:00:00"), ("2024-03-18 10:11:12", "2024-03-18T10:11:12"),
    ("2024-03-18T10:11:12", "2024-03-18T10:11:12"), ("18/03/2024", "2024-03-18T00:00:00"),
    ("2023-02-30", None), ("18.03.2024", None), ("pending", None), (" 2024-03-18", None), ("2024-3-18", None),
])
def test_parse_run_date(spark, text, iso):
    row = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(parse_run_date("t"), "yyyy-MM-dd'T'HH:mm:ss").alias("v")).first()
    assert row["v"] == iso


rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "a "]))),
    max_size=40,
)


@given(rows_strategy)
@settings(max_examples=15, deadline=None)
def test_dedupe_is_idempotent_and_surplus_counts_copies(spark, rows):
    df = spark.createDataFrame(rows, "k int, t string")
    once = dedupe_rows(df)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, dedupe_rows(once).collect()), key=repr)
    assert surplus_copies(df).first()["surplus"] == len(rows) - len(set(rows))


@given(st.lists(st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)), max_size=60))
@settings(max_examples=15, deadline=None)
def test_histogram_counts_sum_to_non_null_count(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    counts = histograms(df, ["x"]).collect()
    present = [v for v in values if v is not None]
    assert sum(r["count"] for r in counts) == len(present)
    assert len(counts) == (10 if present else 0)


def test_histogram_of_constant_column_widens_bounds(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double")
    rows = sorted(histograms(df, ["x"]).collect(), key=lambda r: r["bin"])
    assert rows[0]["lower"] == 1.5 and rows[-1]["upper"] == 2.5
    assert sum(r["count"] for r in rows) == 2


def test_histogram_does_not_depend_on_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 37 / 7.0).alias("x"))
    a = sorted(map(tuple, histograms(df, ["x"]).collect()))
    b = sorted(map(tuple, histograms(df.repartition(13), ["x"]).collect()))
    assert a == b


def test_value_counts_keep_nulls_and_exact_text(spark):
    df = spark.createDataFrame([("plasma",), ("plasma ",), ("Plasma",), (None,), ("plasma",)], "type string")
    got = {(r["value"]): r["rows"] for r in value_counts(df, ["type"]).collect()}
    assert got == {"plasma": 2, "plasma ": 1, "Plasma": 1, None: 1}


def test_box_stats_match_linear_quantiles(spark):
    import numpy as np

    values = [0.1, 0.2, 0.2, 0.3, 0.35, 0.4, 0.9, 5.0, None]
    df = spark.createDataFrame([("p", v) for v in values], "g string, v double")
    row = box_stats(df, "v", "g").first()
    present = np.array([v for v in values if v is not None])
    q1, med, q3 = np.percentile(present, [25, 50, 75])
    assert row["n"] == 8
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx((q1, med, q3))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = present[(present >= lo) & (present <= hi)]
    assert row["whisker_low"] == inside.min() and row["whisker_high"] == inside.max()
    assert row["outliers"] == len(present) - len(inside)


def test_search_rejects_bad_predicates(spark):
    df = spark.createDataFrame([(1, 0.5)], "sample_id long, sample_quality double")
    assert search_rows(df, "sample_quality > 0.9").count() == 0
    with pytest.raises(InvalidPredicateError):
        search_rows(df, "no_such_column > 1")
    with pytest.raises(InvalidPredicateError):
        search_rows(df, "sample_quality >>> 1")


def test_csv_round_trip_keeps_text_and_nulls_tokens(spark, tmp_out):
    # Made-up rows with awkward text: commas, quotes, padding, tabs and Unicode.
    rows = [(1, 'a, "quoted" note', " 0.5 ", "NA"), (2, "tab\there", "n.d.", ""), (2, "tab\there", "n.d.", ""),
            (3, "Zürich", None, "null"), (None, "line\nbreak", "1e-3", "Finished ")]
    df = spark.createDataFrame(rows, "sample_id long, fail_reason string, detection_value string, sample_status string")
    path = os.path.join(tmp_out, "results.csv")
    sink_csv(df, path)
    back = scan_csv(spark, path, {"sample_id": "bigint"})
    assert back.columns == df.columns
    got = sorted(map(tuple, back.collect()), key=repr)
    want = sorted([(1, 'a, "quoted" note', " 0.5 ", None), (2, "tab\there", "n.d.", None),
                   (2, "tab\there", "n.d.", None), (3, "Zürich", None, None),
                   (None, "line\nbreak", "1e-3", "Finished ")], key=repr)
    assert got == want


def test_load_dataset_dispatches_on_extension(spark, tmp_out):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    path = os.path.join(tmp_out, "table.Parquet")
    df.write.parquet(path)
    assert load_dataset(spark, path).collect() == df.collect()
    with pytest.raises(ValueError, match="json"):
        load_dataset(spark, os.path.join(tmp_out, "table.json"))
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, os.path.join(tmp_out, "absent.csv"))


def test_preview_records_are_json_objects(spark, sf_dir):
    merged = merged_table(spark, sf_dir)
    rows = preview_records_frame(merged).orderBy("position").collect()
    first = merged.orderBy("sample_id").limit(10).collect()
    assert [r["position"] for r in rows] == list(range(1, 11))
    for row, expected in zip(rows, first):
        record = json.loads(row["record"])
        assert set(record) == set(merged.columns)
        for name in merged.columns:
            value = expected[name]
            assert record[name] == (pytest.approx(value) if isinstance(value, float) else value)


def test_kept_and_orphan_rows_partition_the_joined_rows(spark, sf_dir):
    from assayflow.plans.merge import clean_frame, extracted_tables, joined_frame, orphan_frame

    joined = joined_frame(extracted_tables(spark, sf_dir))
    kept = {r["sample_id"] for r in clean_frame(joined).select("sample_id").collect()}
    orphans = {r["sample_id"] for r in orphan_frame(joined).select("sample_id").collect()}
    everything = [r["sample_id"] for r in joined.select("sample_id").collect()]
    assert not kept & orphans
    assert kept | orphans == set(everything)
    assert len(kept) + len(orphans) == len(everything)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from assayflow.plans.merge import extracted_tables, joined_frame, clean_frame
    from assayflow.plans.summaries import cohort_summary_frame

    ex = extracted_tables(spark, sf_dir)
    base = sorted(map(tuple, cohort_summary_frame(clean_frame(joined_frame(ex))).collect()))
    shuffled = type(ex)(projects=ex.projects.repartition(3), registrations=ex.registrations.repartition(11),
                        results=ex.results.repartition(5))
    again = sorted(map(tuple, cohort_summary_frame(clean_frame(joined_frame(shuffled))).collect()))
    assert base == again


def test_overflowing_numbers_are_null(spark):
    df = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "x string")
    assert [r[0] for r in df.select(parse_decimal("x")).collect()] == [None, None, 1000.0]


def test_range_search_skips_stored_rows_outside_its_range(spark, tmp_out):
    path = f"{tmp_out}/stored"
    store_for_search(spark.range(100_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("x"), "id"), path, "x", files=20)
    found = spark.read.parquet(path).where(F.col("x").between(500, 509))
    spark_plan = found._jdf.queryExecution().executedPlan()
    n = found._jdf.queryExecution().toRdd().count()
    read = spark_plan.collectLeaves().head().metrics().get("numOutputRows").get().value()
    assert n == found.count() and n <= read < 15_000
