"""Isolation-forest anomaly flags over the merged table, overall and per cohort.

The anomaly monitor runs over the whole merged table: every numeric
column (identifiers included) is a feature, NULLs count as 0, and the most anomalous five
percent of rows are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.operators.isolation_forest import ForestParams, isolation_forest, numeric_features
from assayflow.operators.profile import missing_profile, surplus_copies
from assayflow.plans.extract import COHORT_KEY
from assayflow.plans.merge import merged_table


def isolation_forest_flags_frame(merged: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """(sample_id, score, is_anomaly) for every merged sample."""
    return isolation_forest(merged, "sample_id", None, params)


def isolation_forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores of the merged samples, flagging the most anomalous five percent."""
    return isolation_forest_flags_frame(merged_table(spark, data_dir))


def anomaly_count_by_cohort_frame(merged: DataFrame, flags: DataFrame) -> DataFrame:
    """Per cohort key: samples, flagged samples and their share."""
    return (
        merged.select("sample_id", *COHORT_KEY)
        .join(flags.select("sample_id", "is_anomaly"), "sample_id")
        .groupBy(*COHORT_KEY)
        .agg(F.count(F.lit(1)).alias("samples"), F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("anomalies"))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("samples"))
    )


def anomaly_count_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomalies per cohort.

    The merged table feeds both the forest and the per-cohort count, so it is checkpointed
    once instead of being rebuilt from the exports twice.
    """
    merged = merged_table(spark, data_dir).checkpoint(eager=True)
    return anomaly_count_by_cohort_frame(merged, isolation_forest_flags_frame(merged))


def quality_report_frame(merged: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """The data-quality monitor over a whole table: rows of (metric, column, value).

    ``missing`` per column with missing cells, one ``duplicate_rows`` row (surplus copies of
    whole rows) and one ``anomalous_rows`` row (isolation-forest flags); without numeric
    columns the last is ``no_numeric_columns`` with value 0.
    """
    missing = missing_profile(merged).select(
        F.lit("missing").alias("metric"), "column", F.col("missing").cast("long").alias("value")
    )
    duplicates = surplus_copies(merged).select(
        F.lit("duplicate_rows").alias("metric"), F.lit(None).cast("string").alias("column"),
        F.col("surplus").cast("long").alias("value"),
    )
    if not numeric_features(merged, "sample_id"):
        anomalies = merged.sparkSession.range(1).select(
            F.lit("no_numeric_columns").alias("metric"), F.lit(None).cast("string").alias("column"),
            F.lit(0).cast("long").alias("value"),
        )
    else:
        flags = isolation_forest(merged, "sample_id", None, params)
        anomalies = flags.agg(F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("value")).select(
            F.lit("anomalous_rows").alias("metric"), F.lit(None).cast("string").alias("column"),
            F.col("value").cast("long"),
        )
    return missing.unionByName(duplicates).unionByName(anomalies)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor over the whole merged table: missing counts, duplicate rows, anomaly count.

    The three figures read one checkpointed copy of the merged table.
    """
    return quality_report_frame(merged_table(spark, data_dir).checkpoint(eager=True))
