"""Extraction of the three sample-tracking exports.

Each export is read, its missing-value tokens become NULL, exact repeated rows are kept
once and rows missing a required key are dropped.  Conflicting rows that share a key are
kept here; the key gate of the merge reports them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.headers import normalize_columns
from assayflow.functions.missing import null_tokens
from assayflow.functions.parsing import parse_whole_number
from assayflow.operators.clean import dedupe_rows, drop_null_keys
from assayflow.sources.files import load_dataset, load_ragged_csv, read_table

COHORT_KEY: tuple[str, ...] = ("project_code", "study_code", "study_cohort_code")
SAMPLE_KEY: tuple[str, ...] = ("sample_id",)

PROJECT_COLUMNS: tuple[str, ...] = (
    "project_name",
    "project_code",
    "study_name",
    "study_code",
    "study_cohort_name",
    "study_cohort_code",
    "disease_name",
    "project_manager_name",
)
REGISTRATION_COLUMNS: tuple[str, ...] = (
    "sample_id",
    "subject_id",
    "project_code",
    "study_code",
    "study_cohort_code",
    "type",
)
RESULT_COLUMNS: tuple[str, ...] = (
    "sample_id",
    "cancer_detected",
    "detection_value",
    "sample_quality",
    "sample_quality_minimum_threshold",
    "sample_status",
    "fail_reason",
    "date_of_run",
)
DELIVERY_COLUMNS: tuple[str, ...] = (
    "delivery_id",
    "delivered_at",
    "source_file",
    *RESULT_COLUMNS,
)
MEASURE_COLUMNS: tuple[str, ...] = ("detection_value", "sample_quality", "sample_quality_minimum_threshold")

# Table names of the exports inside a data folder.
PROJECTS_TABLE = "projects"
REGISTRATIONS_TABLE = "subject_samples"
RESULTS_TABLE = "sample_run_results"
DELIVERIES_TABLE = "result_deliveries"


@dataclass(frozen=True)
class RawTables:
    """The three raw exports as read, before any cleaning."""

    projects: DataFrame
    registrations: DataFrame
    results: DataFrame


def read_raw_tables(spark: SparkSession, data_dir: str,
                    names: tuple[str, str, str] = (PROJECTS_TABLE, REGISTRATIONS_TABLE, RESULTS_TABLE)) -> RawTables:
    """Read the three exports of a data folder as Parquet tables."""
    return RawTables(*(read_table(spark, data_dir, name) for name in names))


def prepare_projects_frame(projects: DataFrame) -> DataFrame:
    """Registry rows with tokens as NULL and rows missing a key part dropped (repeats kept)."""
    return drop_null_keys(null_tokens(projects.select(*PROJECT_COLUMNS)), COHORT_KEY)


def prepare_registrations_frame(registrations: DataFrame) -> DataFrame:
    """Registrations with tokens as NULL and rows missing ids or key dropped (repeats kept)."""
    required = ("sample_id", "subject_id", *COHORT_KEY)
    return drop_null_keys(null_tokens(registrations.select(*REGISTRATION_COLUMNS)), required)


def prepare_results_frame(results: DataFrame) -> DataFrame:
    """Run results with headers normalized, tokens as NULL, rows without id dropped (repeats kept)."""
    return drop_null_keys(null_tokens(normalize_columns(results).select(*RESULT_COLUMNS)), SAMPLE_KEY)


def extract_projects_frame(projects: DataFrame) -> DataFrame:
    """Registry rows: tokens to NULL, exact repeats once, rows with a key part missing dropped.

    Dropping rows by a test on their own values commutes with whole-row deduplication, so
    the filter runs first and the deduplicating shuffle carries fewer rows.
    """
    return dedupe_rows(prepare_projects_frame(projects))


def extract_registrations_frame(registrations: DataFrame) -> DataFrame:
    """Registrations: tokens to NULL, exact repeats once, rows missing ids or key dropped."""
    return dedupe_rows(prepare_registrations_frame(registrations))


def extract_results_frame(results: DataFrame) -> DataFrame:
    """Run results: headers normalized, tokens to NULL, exact repeats once, rows without id dropped.

    Measures stay unparsed text here; they are parsed after the joins.
    """
    return dedupe_rows(prepare_results_frame(results))


def extract_csv_exports(spark: SparkSession, projects_csv: str, subjects_csv: str, samples_csv: str,
                        ragged_dir: str | None = None) -> RawTables:
    """The three exports read from headed CSV files, headers normalized, all columns text.

    A record with more or fewer fields than its header fails the query.  With ``ragged_dir``, missing
    fields are NULL instead, and records with too many are written there, one reject set per export.
    """
    paths = {PROJECTS_TABLE: projects_csv, REGISTRATIONS_TABLE: subjects_csv, RESULTS_TABLE: samples_csv}
    return RawTables(*(normalize_columns(
        load_dataset(spark, path) if ragged_dir is None else load_ragged_csv(spark, path, ragged_dir, name)) for name, path in paths.items()))


def with_typed_ids(exports: RawTables) -> RawTables:
    """Text exports with their ids as bigint; ids that are no whole numbers become NULL."""
    typed = lambda df: df.withColumns({c: parse_whole_number(c) for c in ("sample_id", "subject_id") if c in df.columns})
    return RawTables(exports.projects, typed(exports.registrations), typed(exports.results))


def damaged_id_cases_frame(exports: RawTables) -> DataFrame:
    """Ids of text exports that are present but no whole numbers.

    One row per export, column and failure_case (the text), with the extracted rows that hold it.
    """
    cases = None
    for name, rows in ((REGISTRATIONS_TABLE, extract_registrations_frame(exports.registrations)),
                       (RESULTS_TABLE, extract_results_frame(exports.results))):
        ids = [c for c in ("sample_id", "subject_id") if c in rows.columns]
        found = rows.select(F.explode(F.array(*(
            F.struct(F.lit(c).alias("column"), F.when(parse_whole_number(c).isNull(), F.col(c)).alias("failure_case")) for c in ids))).alias("id"))
        counted = (
            found.where("id.failure_case is not null").groupBy("id.column", "id.failure_case").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("export"), "column", "failure_case", "rows")
        )
        cases = counted if cases is None else cases.union(counted)
    return cases


def extract_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted cohort registry of a data folder."""
    return extract_projects_frame(read_table(spark, data_dir, PROJECTS_TABLE))


def extract_subject_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted sample registrations of a data folder."""
    return extract_registrations_frame(read_table(spark, data_dir, REGISTRATIONS_TABLE))


def extract_sample_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted run-result export of a data folder."""
    return extract_results_frame(read_table(spark, data_dir, RESULTS_TABLE))


# --- expected results as DuckDB SQL ---------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs with them.

TOKEN_LIST_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',"
    " '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)


def _null_token_sql(column: str) -> str:
    return f"CASE WHEN {column} IN {TOKEN_LIST_SQL} THEN NULL ELSE {column} END AS {column}"


def _text_select_sql(columns: tuple[str, ...], ids: tuple[str, ...]) -> str:
    return ", ".join(c if c in ids else _null_token_sql(c) for c in columns)


EXTRACT_PROJECTS_SQL = (
    "SELECT DISTINCT * FROM (SELECT " + _text_select_sql(PROJECT_COLUMNS, ()) + " FROM projects) p"
    " WHERE project_code IS NOT NULL AND study_code IS NOT NULL AND study_cohort_code IS NOT NULL"
)
EXTRACT_SUBJECT_SAMPLES_SQL = (
    "SELECT DISTINCT * FROM (SELECT " + _text_select_sql(REGISTRATION_COLUMNS, ("sample_id", "subject_id"))
    + " FROM subject_samples) s WHERE sample_id IS NOT NULL AND subject_id IS NOT NULL"
    " AND project_code IS NOT NULL AND study_code IS NOT NULL AND study_cohort_code IS NOT NULL"
)
EXTRACT_SAMPLE_RESULTS_SQL = (
    "SELECT DISTINCT * FROM (SELECT " + _text_select_sql(RESULT_COLUMNS, ("sample_id",))
    + " FROM sample_run_results) r WHERE sample_id IS NOT NULL"
)
