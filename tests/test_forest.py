"""Isolation forest laws: planted outliers rank first, about 5% flagged, seed fixes the result."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayflow.operators.isolation_forest import ForestParams, average_path_length, exact_quantile, isolation_forest
from assayflow.plans.anomaly import anomaly_count_by_cohort, isolation_forest_flags, quality_report


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    # Centred on 0, so cells left NULL (filled with 0) are ordinary, not outliers.
    normal = rng.normal(0.0, 0.05, size=(2000, 2))
    outliers = np.array([[5.0, 5.0], [-4.0, 6.0], [6.0, -5.0], [9.0, 9.0], [-7.0, -7.0]])
    x = np.vstack([normal, outliers])
    rows = [(int(i), float(a), float(b) if i % 97 else None) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "id long, a double, b double"), len(normal)


def test_average_path_length():
    assert average_path_length(np.array([1.0, 2.0]))[0] == 0.0
    assert average_path_length(np.array([2.0]))[0] == pytest.approx(0.1544, abs=1e-4)
    assert average_path_length(np.array([256.0]))[0] == pytest.approx(
        2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_planted_outliers_rank_first_and_five_percent_flagged(spark, planted):
    df, n_normal = planted
    flags = isolation_forest(df, "id", ["a", "b"]).toPandas()
    assert flags["score"].between(0, 1, inclusive="right").all()
    top = set(flags.nlargest(5, "score")["id"])
    assert top == set(range(n_normal, n_normal + 5))
    share = flags["is_anomaly"].mean()
    assert 0.04 <= share <= 0.06
    assert flags[flags.is_anomaly].score.min() > flags[~flags.is_anomaly].score.max()


def test_seed_fixes_the_result_and_partitioning_does_not_matter(spark, planted):
    df, _ = planted
    a = isolation_forest(df, "id", ["a", "b"]).toPandas().sort_values("id").reset_index(drop=True)
    b = isolation_forest(df.repartition(7), "id", ["a", "b"]).toPandas().sort_values("id").reset_index(drop=True)
    assert (a["score"].to_numpy() == b["score"].to_numpy()).all()
    c = isolation_forest(df, "id", ["a", "b"], ForestParams(seed=1)).toPandas().sort_values("id")
    assert not (a["score"].to_numpy() == c["score"].to_numpy()).all()


def test_fewer_than_two_rows_flag_nothing(spark):
    one = spark.createDataFrame([(1, 0.5)], "id long, a double")
    assert isolation_forest(one, "id").filter(F.col("is_anomaly")).count() == 0


def test_merged_table_flags_and_cohort_counts_agree(spark, sf_dir):
    flags = isolation_forest_flags(spark, sf_dir)
    flagged = flags.filter("is_anomaly").count()
    total = flags.count()
    assert abs(flagged / total - 0.05) < 0.01
    per_cohort = anomaly_count_by_cohort(spark, sf_dir).agg(F.sum("anomalies")).first()[0]
    assert per_cohort == flagged


def test_quality_report_rows(spark, sf_dir):
    rows = quality_report(spark, sf_dir).collect()
    metrics = {r["metric"] for r in rows}
    assert metrics == {"missing", "duplicate_rows", "anomalous_rows"}
    dup = [r for r in rows if r["metric"] == "duplicate_rows"][0]
    assert dup["value"] == 0 and dup["column"] is None


def test_quantile_is_exact_whatever_the_partitioning(spark):
    values = np.random.default_rng(2).normal(size=120_000)
    table = spark.createDataFrame(pd.DataFrame({"score": values}))
    cuts = {exact_quantile(table.repartition(n), "score", 0.95, 10_000) for n in (1, 3, 16)}
    assert len(cuts) == 1 and cuts.pop() == pytest.approx(np.quantile(values, 0.95), abs=1e-12)
    assert exact_quantile(table.limit(0), "score", 0.95, 10_000) is None
