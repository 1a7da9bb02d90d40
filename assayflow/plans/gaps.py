"""Rows the batch join drops silently, and cohort keys that almost match the registry.

The inner join of results with registrations loses registered samples without a result
(pending) and results of samples never registered; registration cohort keys that differ
from a registry key only by padding or case explain many orphans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.parsing import strip_space
from assayflow.plans.extract import (
    COHORT_KEY,
    EXTRACT_PROJECTS_SQL,
    EXTRACT_SAMPLE_RESULTS_SQL,
    EXTRACT_SUBJECT_SAMPLES_SQL,
    extract_registrations_frame,
    extract_results_frame,
    prepare_registrations_frame,
    prepare_results_frame,
    read_raw_tables,
)
from assayflow.plans.merge import (
    JOINED_CTE_SQL,
    extracted_tables,
    gated_joined_frame,
    orphan_frame,
)


def pending_samples_frame(registrations: DataFrame, results: DataFrame) -> DataFrame:
    """Registration rows whose sample_id occurs in no result row (left anti join)."""
    return registrations.join(results.select("sample_id"), "sample_id", "left_anti")


def unregistered_results_frame(results: DataFrame, registrations: DataFrame) -> DataFrame:
    """Result rows whose sample_id occurs in no registration row (left anti join)."""
    return results.join(registrations.select("sample_id"), "sample_id", "left_anti")


def pending_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered samples that have no run result."""
    raw = read_raw_tables(spark, data_dir)
    return pending_samples_frame(extract_registrations_frame(raw.registrations), prepare_results_frame(raw.results))


def unregistered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run results whose sample was never registered."""
    raw = read_raw_tables(spark, data_dir)
    return unregistered_results_frame(extract_results_frame(raw.results), prepare_registrations_frame(raw.registrations))


def _fold(col: str) -> Column:
    return F.upper(strip_space(col))


def cohort_key_near_misses_frame(registrations: DataFrame, projects: DataFrame) -> DataFrame:
    """Registration keys without an exact registry match that match after trimming and upper-casing.

    Registrations are first counted per raw key (one row per distinct key), so the joins
    with the registry touch distinct keys only, never the registration rows.
    """
    keys = list(COHORT_KEY)
    per_key = registrations.groupBy(*keys).agg(F.count(F.lit(1)).alias("registrations"))
    registry = projects.select(*keys).distinct()
    unmatched = per_key.join(registry, keys, "left_anti")
    folded_registry = registry.select(
        *[F.col(k).alias(f"reg_{k}") for k in keys], *[_fold(k).alias(f"_f_{k}") for k in keys]
    )
    folded = unmatched.select(*keys, "registrations", *[_fold(k).alias(f"_f_{k}") for k in keys])
    return folded.join(folded_registry, [f"_f_{k}" for k in keys]).select(
        *keys, *[f"reg_{k}" for k in keys], "registrations"
    )


def cohort_key_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration cohort keys that match the registry only after trimming and case folding."""
    ex = extracted_tables(spark, data_dir)
    return cohort_key_near_misses_frame(ex.registrations, ex.projects)


def cohort_orphan_breakdown_frame(orphans: DataFrame, projects: DataFrame) -> DataFrame:
    """Orphan samples per raw registration cohort key, why they are orphans, and the registry
    key they match after trimming and upper-casing (NULL when none does).

    ``reason`` is ``nameless_registry_row`` when the exact key is in the registry with no
    project name, else ``no_registry_match``.  Orphans are counted per key first, so the
    joins with the registry touch distinct keys only.
    """
    keys = list(COHORT_KEY)
    per_key = orphans.groupBy(*keys).agg(F.count(F.lit(1)).alias("orphans"))
    registry = projects.select(*keys).distinct()
    exact = registry.withColumn("_exact", F.lit(True))
    flagged = per_key.join(exact, keys, "left").withColumn(
        "reason", F.when(F.col("_exact"), F.lit("nameless_registry_row")).otherwise(F.lit("no_registry_match"))
    )
    folded_registry = registry.select(
        *[F.col(k).alias(f"reg_{k}") for k in keys], *[_fold(k).alias(f"_f_{k}") for k in keys]
    )
    folded = flagged.select(*keys, "reason", "orphans", *[_fold(k).alias(f"_o_{k}") for k in keys])
    same_folded = F.lit(True)
    same_raw = F.lit(True)
    for k in keys:
        same_folded = same_folded & (F.col(f"_o_{k}") == F.col(f"_f_{k}"))
        same_raw = same_raw & (F.col(k) == F.col(f"reg_{k}"))
    # A key that is itself in the registry (nameless row) is not its own near miss.
    return folded.join(folded_registry, same_folded & ~same_raw, "left").select(
        *keys, "reason", "orphans", *[f"reg_{k}" for k in keys]
    )


def cohort_orphan_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan samples per registration cohort key, with their reason and nearest registry key."""
    ex = extracted_tables(spark, data_dir)
    return cohort_orphan_breakdown_frame(orphan_frame(gated_joined_frame(ex)), ex.projects)


# --- expected results as DuckDB SQL ---------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs with them.

PENDING_SAMPLES_SQL = (
    "WITH xs AS (" + EXTRACT_SUBJECT_SAMPLES_SQL + "), xr AS (" + EXTRACT_SAMPLE_RESULTS_SQL + ")"
    " SELECT * FROM xs WHERE sample_id NOT IN (SELECT sample_id FROM xr)"
)
UNREGISTERED_RESULTS_SQL = (
    "WITH xs AS (" + EXTRACT_SUBJECT_SAMPLES_SQL + "), xr AS (" + EXTRACT_SAMPLE_RESULTS_SQL + ")"
    " SELECT * FROM xr WHERE sample_id NOT IN (SELECT sample_id FROM xs)"
)
_FOLD_SQL = "upper(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+$', '', 'g'))"
COHORT_KEY_NEAR_MISSES_SQL = (
    "WITH xs AS (" + EXTRACT_SUBJECT_SAMPLES_SQL + "), xp AS (" + EXTRACT_PROJECTS_SQL + "),"
    " k AS (SELECT project_code, study_code, study_cohort_code, count(*)::BIGINT AS registrations FROM xs"
    " GROUP BY ALL), u AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM xp WHERE xp.project_code = k.project_code"
    " AND xp.study_code = k.study_code AND xp.study_cohort_code = k.study_cohort_code)),"
    " r AS (SELECT DISTINCT project_code, study_code, study_cohort_code FROM xp)"
    " SELECT u.project_code, u.study_code, u.study_cohort_code, r.project_code AS reg_project_code,"
    " r.study_code AS reg_study_code, r.study_cohort_code AS reg_study_cohort_code, u.registrations FROM u JOIN r ON "
    + " AND ".join(f"{_FOLD_SQL.format(c='u.' + k)} = {_FOLD_SQL.format(c='r.' + k)}" for k in COHORT_KEY)
)
COHORT_ORPHAN_BREAKDOWN_SQL = (
    JOINED_CTE_SQL + ", k AS (SELECT project_code, study_code, study_cohort_code, count(*)::BIGINT AS orphans"
    " FROM joined WHERE project_name IS NULL GROUP BY ALL),"
    " r AS (SELECT DISTINCT project_code, study_code, study_cohort_code FROM xp),"
    " f AS (SELECT k.*, CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.project_code = k.project_code"
    " AND r.study_code = k.study_code AND r.study_cohort_code = k.study_cohort_code)"
    " THEN 'nameless_registry_row' ELSE 'no_registry_match' END AS reason FROM k),"
    " m AS (SELECT f.project_code, f.study_code, f.study_cohort_code, f.reason, f.orphans,"
    " r.project_code AS rp, r.study_code AS rs, r.study_cohort_code AS rc FROM f LEFT JOIN r ON "
    + " AND ".join(f"{_FOLD_SQL.format(c='f.' + k)} = {_FOLD_SQL.format(c='r.' + k)}" for k in COHORT_KEY)
    + " AND NOT (r.project_code = f.project_code AND r.study_code = f.study_code"
    " AND r.study_cohort_code = f.study_cohort_code))"
    " SELECT project_code, study_code, study_cohort_code, reason, orphans, rp AS reg_project_code,"
    " rs AS reg_study_code, rc AS reg_study_cohort_code FROM m"
)
