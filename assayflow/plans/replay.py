"""Bringing quarantined samples back whose cohort key is registered in another spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.parsing import parse_whole_number, strip_space
from assayflow.plans.batch import (
    MERGED_OUTPUT,
    SUMMARY_OUTPUT,
    read_output,
)
from assayflow.plans.extract import COHORT_KEY, PROJECT_COLUMNS
from assayflow.plans.merge import (
    JOINED_CTE_SQL,
    MERGED_COLUMNS,
    clean_frame,
    clean_values,
    extracted_tables,
    gated_joined_frame,
    orphan_frame,
    parse_decimal_sql,
    repair_status_sql,
)
from assayflow.plans.summaries import SUMMARY_KEYS, cohort_summary_frame
from assayflow.plans.validation import ORPHANS_OUTPUT
from assayflow.session import checkpoint_root, fresh_work_dir
from assayflow.sources.files import sink_csv, sink_parquet
from assayflow.sources.runs import publish, start_run


def _folded(column: str) -> Column:
    return F.upper(strip_space(column))


def recovered_frame(orphans: DataFrame, registry: DataFrame) -> DataFrame:
    """Orphans as merged rows, where exactly one registry row matches their cohort key but for case and blanks.

    Names and codes become those of the registry row, which must have a project name.
    """
    keys = {f"_{k}": _folded(k) for k in COHORT_KEY}
    row = F.min(F.struct(*PROJECT_COLUMNS)).alias("_row")
    single = (
        registry.withColumns(keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), row)
        .where((F.col("_rows") == 1) & F.col("_row.project_name").isNotNull()).drop("_rows")
    )
    found = orphans.withColumns(keys).join(single, list(keys))
    return clean_values(found.select(*(F.col(f"_row.{c}").alias(c) if c in PROJECT_COLUMNS else F.col(c) for c in MERGED_COLUMNS)))


def publish_merge(spark: SparkSession, out_dir: str, merged: DataFrame, orphans: DataFrame) -> None:
    """Publish a merged table, its cohort summary and the orphans left as one run of ``out_dir``."""
    run = start_run(spark, out_dir)
    sink_parquet(merged, run.path(MERGED_OUTPUT))
    summary = cohort_summary_frame(spark.read.parquet(run.path(MERGED_OUTPUT)), with_position=False)
    sink_csv(summary.orderBy(*SUMMARY_KEYS).coalesce(1), run.path(SUMMARY_OUTPUT))
    sink_csv(orphans, run.path(ORPHANS_OUTPUT))
    publish(spark, run, (MERGED_OUTPUT, SUMMARY_OUTPUT, ORPHANS_OUTPUT), {})


def replay_quarantine(spark: SparkSession, registry: DataFrame, out_dir: str) -> DataFrame:
    """Move recoverable samples of a batch folder from its orphans to its merged table; returns them.

    The merged table, its summary and the remaining orphans appear together as a new run.  A second
    replay finds nothing more.
    """
    checkpoint_root(spark)
    ids = {c: parse_whole_number(c) for c in ("sample_id", "subject_id")}
    orphans = read_output(spark, out_dir, ORPHANS_OUTPUT).withColumns(ids)
    recovered = recovered_frame(orphans, registry).checkpoint()
    if not recovered.isEmpty():
        merged = read_output(spark, out_dir, MERGED_OUTPUT).unionByName(recovered)
        publish_merge(spark, out_dir, merged, orphans.join(recovered.select("sample_id"), "sample_id", "left_anti").select(*MERGED_COLUMNS))
    return recovered


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports, then recover orphans whose cohort key differs from a registered one in case or blanks only."""
    extracted = extracted_tables(spark, data_dir)
    checkpoint_root(spark)
    joined, out_dir = gated_joined_frame(extracted).checkpoint(), fresh_work_dir(spark, "quarantine-replay")
    publish_merge(spark, out_dir, clean_frame(joined), orphan_frame(joined))
    return replay_quarantine(spark, extracted.projects, out_dir)


# --- expected results as DuckDB SQL ---------------------------------------------------

_SPACE_SQL = r"[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]"
_FOLD_SQL = lambda c: f"upper(regexp_replace({c}, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g'))"
_SAME_SQL = " AND ".join(f"{_FOLD_SQL(f'o.{k}')} = {_FOLD_SQL(f'p.{k}')}" for k in COHORT_KEY)
_SHOWN_SQL = ", ".join(
    f"p.{c}" if c in PROJECT_COLUMNS else f"{repair_status_sql('o.sample_status')} AS {c}" if c == "sample_status"
    else f"{parse_decimal_sql(f'o.{c}')} AS {c}" if c in ("detection_value", "sample_quality", "sample_quality_minimum_threshold") else f"o.{c}"
    for c in MERGED_COLUMNS)
QUARANTINE_REPLAY_SQL = JOINED_CTE_SQL + (
    f", r AS (SELECT {_SHOWN_SQL}, count(*) OVER (PARTITION BY o.sample_id) AS n FROM joined o JOIN xp p ON {_SAME_SQL} WHERE o.project_name IS NULL)"
    f" SELECT {', '.join(MERGED_COLUMNS)} FROM r WHERE n = 1 AND project_name IS NOT NULL"
)
