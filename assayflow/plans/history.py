"""What the delivery feed tells about the past of each sample, and what it would change.

``sample_result_history`` keeps every state a sample's result has been in, with the time it was
valid; ``feed_refresh_impact`` compares the cohort summary before and after the newest
deliveries replace the exported results.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.plans.deliveries import (
    DELIVERY_TEXT_COLUMNS,
    UPSERT_CURRENT_RESULTS_SQL,
    VERSION_ORDER,
    distinct_deliveries,
    null_result_tokens,
    upsert_frame,
)
from assayflow.plans.extract import (
    DELIVERIES_TABLE,
    DELIVERY_COLUMNS,
    EXTRACT_SAMPLE_RESULTS_SQL,
    RESULT_COLUMNS,
    TOKEN_LIST_SQL,
)
from assayflow.plans.merge import Extracted, extracted_tables, merged_from_extracted
from assayflow.plans.summaries import COHORT_SUMMARY_SQL, SUMMARY_KEYS, cohort_summary_frame
from assayflow.session import fresh_work_dir
from assayflow.sources.files import read_table
from assayflow.sources.versions import write_version


def result_history_frame(deliveries: DataFrame) -> DataFrame:
    """Periods of unchanged results per sample, numbered from 1, from distinct deliveries.

    Of deliveries at one instant the greatest delivery_id counts.  A delivery that repeats the
    values before it prolongs their period.  Rows without a sample_id are skipped.  All windows
    share one partitioning and order, so the samples are shuffled and sorted once.
    """
    versions = Window.partitionBy("sample_id").orderBy(*VERSION_ORDER)
    values = F.struct(*DELIVERY_TEXT_COLUMNS)
    return (
        null_result_tokens(deliveries.where(F.col("sample_id").isNotNull()))
        .withColumn("_next", F.lead("delivered_at").over(versions))
        .where(~F.col("_next").eqNullSafe(F.col("delivered_at")))
        .withColumn("_previous", F.lag(values).over(versions))
        .where(~F.col("_previous").eqNullSafe(values))
        .select("sample_id", F.row_number().over(versions).cast("long").alias("version"), "delivery_id",
                F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(versions).alias("valid_to"),
                *DELIVERY_TEXT_COLUMNS)
    )


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(read_table(spark, data_dir, DELIVERIES_TABLE).select(*DELIVERY_COLUMNS))


def sample_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result history of every delivered sample as a table, and return it."""
    return write_version(result_history_frame(_deliveries(spark, data_dir)), fresh_work_dir(spark, "result-history"))


def feed_refresh_impact_frame(extracted: Extracted, deliveries: DataFrame) -> DataFrame:
    """The cohort summary with the exported and with the newest delivered results, side by side.

    A cohort that one side lacks has no samples there.  Fails when run if a join key repeats.
    """
    refreshed = upsert_frame(extracted.results, deliveries).select(*RESULT_COLUMNS)
    prepared = extracted.prepared and (*extracted.prepared[:2], refreshed)
    sides = {"before": extracted, "after": replace(extracted, results=refreshed, prepared=prepared)}
    figures = {"samples": "samples_detected", "finished": "sample_with_status_finished", "finished_pct": "finished_pct",
               "lowest_detection_value": "lowest_detection_value"}
    before, after = (
        cohort_summary_frame(merged_from_extracted(ex), with_position=False)
        .select(*SUMMARY_KEYS, *(F.col(c).alias(f"{name}_{side}") for name, c in figures.items()))
        for side, ex in sides.items()
    )
    columns = [f"{name}_{side}" for name in figures for side in sides]
    return (
        before.join(after, list(SUMMARY_KEYS), "full_outer").select(*SUMMARY_KEYS, *columns)
        .na.fill(0, columns[:4])
    )


def feed_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each cohort's summary changes once the newest delivered results are merged in."""
    return feed_refresh_impact_frame(extracted_tables(spark, data_dir), _deliveries(spark, data_dir))


# --- expected results as DuckDB SQL ---------------------------------------------------

_VALUES_SQL = ", ".join(DELIVERY_TEXT_COLUMNS)
_CHANGED_SQL = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in DELIVERY_TEXT_COLUMNS)
SAMPLE_RESULT_HISTORY_SQL = (
    "WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM result_deliveries), n AS (SELECT sample_id, delivery_id, delivered_at, "
    + ", ".join(f"CASE WHEN {c} NOT IN {TOKEN_LIST_SQL} THEN {c} END AS {c}" for c in DELIVERY_TEXT_COLUMNS)
    + " FROM d WHERE sample_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sample_id, delivered_at ORDER BY delivery_id DESC) = 1),"
    f" p AS (SELECT *, lag(delivery_id) OVER w IS NULL OR {_CHANGED_SQL} AS opens FROM n"
    " WINDOW w AS (PARTITION BY sample_id ORDER BY delivered_at))"
    " SELECT sample_id, (row_number() OVER w)::BIGINT AS version, delivery_id, delivered_at AS valid_from,"
    f" lead(delivered_at) OVER w AS valid_to, {_VALUES_SQL} FROM p WHERE opens"
    " WINDOW w AS (PARTITION BY sample_id ORDER BY delivered_at)"
)
_REFRESHED_SQL = f"SELECT {', '.join(RESULT_COLUMNS)} FROM ({UPSERT_CURRENT_RESULTS_SQL}) u"
FEED_REFRESH_IMPACT_SQL = (
    f"SELECT {', '.join(SUMMARY_KEYS)}, coalesce(b.samples_detected, 0) AS samples_before,"
    " coalesce(a.samples_detected, 0) AS samples_after, coalesce(b.sample_with_status_finished, 0) AS finished_before,"
    " coalesce(a.sample_with_status_finished, 0) AS finished_after, b.finished_pct AS finished_pct_before,"
    " a.finished_pct AS finished_pct_after, b.lowest_detection_value AS lowest_detection_value_before,"
    f" a.lowest_detection_value AS lowest_detection_value_after FROM ({COHORT_SUMMARY_SQL}) b"
    f" FULL JOIN ({COHORT_SUMMARY_SQL.replace(EXTRACT_SAMPLE_RESULTS_SQL, _REFRESHED_SQL)}) a USING ({', '.join(SUMMARY_KEYS)})"
)
