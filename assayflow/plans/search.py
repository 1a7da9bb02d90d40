"""Analysts' searches over the merged table, as Spark queries.

Questions such as "all samples with detection value between 0.2 and 1 and cancer
detected" or "the last five samples by date of run" are each a filter or a bounded top-n
over the whole merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.parsing import parse_run_date
from assayflow.operators.clean import flag_equals
from assayflow.operators.search import below, json_records, open_range, search_rows, top_n
from assayflow.plans.merge import MERGED_CTE_SQL, merged_table, parse_run_date_sql
from assayflow.session import fresh_work_dir

# Default predicate of the sample search: good-quality plasma samples.
EXAMPLE_PREDICATE = "sample_quality >= 0.9 and type = 'plasma'"


def agent_range_search_frame(merged: DataFrame, lo: float = 0.2, hi: float = 1.0) -> DataFrame:
    """Rows with ``lo < detection_value < hi`` and cancer detected exactly 'Yes', with the flag."""
    flagged = merged.withColumn("cancer_detected_bool", flag_equals("cancer_detected", "Yes"))
    return flagged.filter(open_range("detection_value", lo, hi) & F.col("cancer_detected_bool"))


def agent_range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with detection value strictly between 0.2 and 1 and cancer detected."""
    return agent_range_search_frame(merged_table(spark, data_dir))


def store_for_search(df: DataFrame, path: str, column: str, files: int | None = None) -> None:
    """Write ``df`` as Parquet so that searches by ``column`` skip what lies outside their range.

    Rows are dealt into ranges of the column (``files`` of them, or as many as Spark finds fit) and sorted
    within each, so the files' and row groups' least and greatest values barely overlap.
    """
    ranged = df.repartitionByRange(column) if files is None else df.repartitionByRange(files, column)
    ranged.sortWithinPartitions(column).write.mode("overwrite").option("parquet.block.size", 16 << 20).parquet(path)


def stored_range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged table by detection value, then answer :func:`agent_range_search` from it."""
    path = f"{fresh_work_dir(spark, 'stored-search')}/merged_samples"
    store_for_search(merged_table(spark, data_dir), path, "detection_value")
    return agent_range_search_frame(spark.read.parquet(path))


def search_samples(spark: SparkSession, data_dir: str, predicate: str = EXAMPLE_PREDICATE) -> DataFrame:
    """Every merged row matching a caller's Spark SQL predicate (invalid predicates raise)."""
    return search_rows(merged_table(spark, data_dir), predicate)


def low_quality_samples_frame(merged: DataFrame) -> DataFrame:
    """Rows whose quality is strictly below their own run's minimum threshold."""
    return merged.filter(below("sample_quality", "sample_quality_minimum_threshold"))


def low_quality_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose quality is below their run's minimum quality threshold."""
    return low_quality_samples_frame(merged_table(spark, data_dir))


def preview_records_frame(merged: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by sample_id as JSON records: (position, sample_id, record)."""
    return json_records(merged, [F.col("sample_id").asc()], n).select("position", "sample_id", "record")


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the first ten merged rows as JSON records."""
    return preview_records_frame(merged_table(spark, data_dir))


def latest_runs_frame(merged: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` samples by parsed run date (unparseable last, ties by sample_id)."""
    dated = merged.select("sample_id", "date_of_run", parse_run_date("date_of_run").alias("run_at"))
    return top_n(dated, [F.col("run_at").desc_nulls_last(), F.col("sample_id").asc()], n)


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five samples by date of run."""
    return latest_runs_frame(merged_table(spark, data_dir))


# --- expected results as DuckDB SQL ---------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs with them.

AGENT_RANGE_SEARCH_SQL = MERGED_CTE_SQL + (
    " SELECT *, coalesce(cancer_detected = 'Yes', false) AS cancer_detected_bool FROM merged"
    " WHERE detection_value > 0.2 AND detection_value < 1 AND cancer_detected = 'Yes'"
)
SEARCH_SAMPLES_SQL = MERGED_CTE_SQL + " SELECT * FROM merged WHERE sample_quality >= 0.9 AND type = 'plasma'"
LOW_QUALITY_SAMPLES_SQL = MERGED_CTE_SQL + " SELECT * FROM merged WHERE sample_quality < sample_quality_minimum_threshold"
LATEST_RUNS_SQL = MERGED_CTE_SQL + (
    f", d AS (SELECT sample_id, date_of_run, {parse_run_date_sql('date_of_run')} AS run_at FROM merged)"
    " SELECT * FROM (SELECT (row_number() OVER (ORDER BY run_at DESC NULLS LAST, sample_id))::INTEGER AS rank,"
    " sample_id, date_of_run, run_at FROM d) WHERE rank <= 5"
)
