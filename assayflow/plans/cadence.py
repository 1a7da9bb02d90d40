"""How regularly subjects are sampled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.functions.parsing import run_day
from assayflow.plans.merge import MERGED_CTE_SQL, merged_table, parse_run_date_sql


def subject_sampling_cadence_frame(merged: DataFrame) -> DataFrame:
    """Per subject: distinct run dates, and the median and longest gap in days between neighbours.

    Subjects with fewer than two run dates have no gaps (NULL).  Rows are reduced to one per
    subject and day before the shuffle, so that a subject with any share of the rows leaves no
    more than the calendar has days.
    """
    days = merged.select("subject_id", run_day("date_of_run").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("subject_id").orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff("day", previous))
    return gaps.groupBy("subject_id").agg(
        F.count("day").alias("run_dates"),
        F.percentile("gap", F.lit(0.5)).alias("median_gap_days"),
        F.max("gap").cast("long").alias("longest_gap_days"),
    )


def subject_sampling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and longest gap between the run dates of each subject's samples."""
    return subject_sampling_cadence_frame(merged_table(spark, data_dir))


SUBJECT_SAMPLING_CADENCE_SQL = MERGED_CTE_SQL + (
    f", days AS (SELECT DISTINCT subject_id, CAST({parse_run_date_sql('date_of_run')} AS DATE) AS day FROM merged),"
    " gaps AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY subject_id ORDER BY day NULLS FIRST), day) AS gap"
    " FROM days) SELECT subject_id, count(day)::BIGINT AS run_dates, median(gap)::DOUBLE AS median_gap_days,"
    " max(gap)::BIGINT AS longest_gap_days FROM gaps GROUP BY subject_id"
)
