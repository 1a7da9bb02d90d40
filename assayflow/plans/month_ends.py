"""The cohort summary as it stood at each month's end, from the delivery feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.functions.missing import null_if_token
from assayflow.functions.parsing import parse_decimal
from assayflow.operators.joins import assert_unique, join_many_to_one
from assayflow.plans.deliveries import VERSION_ORDER
from assayflow.plans.extract import (
    COHORT_KEY,
    DELIVERIES_TABLE,
    EXTRACT_PROJECTS_SQL,
    EXTRACT_SUBJECT_SAMPLES_SQL,
    TOKEN_LIST_SQL,
)
from assayflow.plans.merge import Extracted, extracted_tables, parse_decimal_sql
from assayflow.plans.summaries import SUMMARY_KEYS
from assayflow.session import checkpoint_root
from assayflow.sources.files import read_table


def _month_number(moment: Column) -> Column:
    """Months since year 0 of a timestamp, in UTC."""
    utc = F.to_utc_timestamp(moment, F.current_timezone())
    return F.year(utc) * 12 + F.month(utc) - 1


def month_end_summaries(deliveries: DataFrame, registrations: DataFrame, registry: DataFrame) -> DataFrame:
    """Per month and cohort: the summary of the results that were current at the month's end.

    A sample's last delivery of a month stays current until the next month that has one.  Samples are
    summed up by cohort, first and last month of a result, and only these few rows are spread
    over the months between.
    """
    arrived = deliveries.withColumn("_month", _month_number(F.col("delivered_at")))
    last = arrived.agg(F.max("_month")).scalar()
    newest = F.max_by(F.struct("sample_status", "detection_value"), F.struct(*VERSION_ORDER))
    results = arrived.where("sample_id is not null").groupBy("sample_id", "_month").agg(newest.alias("_result"))
    until = F.lead("_month").over(Window.partitionBy("sample_id").orderBy("_month")) - 1
    current = results.withColumn("_until", until).select(
        "sample_id", "_month", "_until", (F.col("_result.sample_status") == "Finished").alias("_finished"),
        parse_decimal(null_if_token("_result.detection_value")).alias("_value"))
    keys = list(SUMMARY_KEYS)
    joined = join_many_to_one(current.join(registrations.select("sample_id", *COHORT_KEY), "sample_id"), registry, list(COHORT_KEY))
    spans = joined.na.drop(subset=keys).groupBy(*keys, "_month", "_until").agg(
        F.count(F.lit(1)).alias("_samples"), F.count_if("_finished").alias("_finished"), F.min("_value").alias("_lowest"))
    return (
        spans.withColumn("_at", F.explode(F.sequence("_month", F.coalesce("_until", last))))
        .groupBy("_at", *keys).agg(
            F.sum("_samples").alias("samples_detected"), F.sum("_finished").alias("sample_with_status_finished"), F.min("_lowest").alias("lowest_detection_value"))
        .select(
            F.make_date(F.floor(F.col("_at") / 12).cast("int"), F.col("_at") % 12 + 1, F.lit(1)).alias("month"), *keys,
            "samples_detected", "sample_with_status_finished",
            (F.col("sample_with_status_finished") / F.col("samples_detected") * 100.0).alias("finished_pct"), "lowest_detection_value")
    )


def month_ends_from(extracted: Extracted, deliveries: DataFrame) -> DataFrame:
    """:func:`month_end_summaries` of extracted exports; raises KeyViolationError if a joined key repeats."""
    checkpoint_root(deliveries.sparkSession)
    registrations, registry = extracted.registrations.checkpoint(), extracted.projects.checkpoint()
    assert_unique(registrations, ["sample_id"], "subject_samples")
    assert_unique(registry, list(COHORT_KEY), "projects")
    return month_end_summaries(deliveries, registrations, registry)


def cohort_summary_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort summary as it stood at the end of each month, so that past reports can be reproduced."""
    return month_ends_from(extracted_tables(spark, data_dir), read_table(spark, data_dir, DELIVERIES_TABLE))


# --- expected results as DuckDB SQL ---------------------------------------------------

_VALUE_SQL = parse_decimal_sql(f"(CASE WHEN detection_value NOT IN {TOKEN_LIST_SQL} THEN detection_value END)")
COHORT_SUMMARY_BY_MONTH_END_SQL = f"""WITH xs AS ({EXTRACT_SUBJECT_SAMPLES_SQL}), xp AS ({EXTRACT_PROJECTS_SQL}),
 b AS (SELECT date_trunc('month', min(delivered_at)) AS lo, date_trunc('month', max(delivered_at)) AS hi FROM result_deliveries),
 m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM b),
 c AS (SELECT m.month, d.sample_id, arg_max(d.sample_status, (d.delivered_at, d.delivery_id)) AS st,
  max((d.delivered_at, d.delivery_id)) AS newest FROM m JOIN result_deliveries d ON d.delivered_at < m.month + INTERVAL 1 MONTH
  WHERE d.sample_id IS NOT NULL GROUP BY ALL),
 v AS (SELECT DISTINCT ON (delivery_id) delivery_id, sample_status = 'Finished' AS finished, {_VALUE_SQL} AS x FROM result_deliveries)
SELECT c.month::DATE AS month, {', '.join(f'p.{k}' for k in SUMMARY_KEYS)}, count(*)::BIGINT AS samples_detected,
 (count(*) FILTER (WHERE v.finished))::BIGINT AS sample_with_status_finished, (count(*) FILTER (WHERE v.finished))::DOUBLE / count(*) * 100 AS finished_pct,
 min(v.x) AS lowest_detection_value
FROM c JOIN v ON v.delivery_id = c.newest[2] JOIN xs s ON s.sample_id = c.sample_id JOIN xp p USING (project_code, study_code, study_cohort_code)
WHERE p.project_name IS NOT NULL AND p.study_name IS NOT NULL AND p.study_cohort_name IS NOT NULL GROUP BY ALL"""
