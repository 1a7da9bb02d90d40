"""The merged sample table and its reject sets.

Results are paired 1:1 with registrations on ``sample_id`` and then looked up in the
cohort registry on the three-part cohort key.  Joined rows whose cohort has no project name
are orphans (reject set ``samples_with_empty_project``); the rest are kept, their status is
repaired (rows whose status needed repair form ``samples_with_invalid_status``) and their
measures are parsed.  A repeated key on a side declared unique fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from assayflow.functions.parsing import VALID_STATUSES, parse_decimal, repair_status
from assayflow.operators.clean import dedupe_rows
from assayflow.operators.joins import (
    UNIQUE_FLAG,
    KeyViolationError,
    conflicting_keys,
    join_many_to_one,
    join_one_to_one,
    key_violations,
    rows_by_key,
)
from assayflow.plans.extract import (
    COHORT_KEY,
    EXTRACT_PROJECTS_SQL,
    EXTRACT_SAMPLE_RESULTS_SQL,
    EXTRACT_SUBJECT_SAMPLES_SQL,
    MEASURE_COLUMNS,
    RawTables,
    prepare_projects_frame,
    prepare_registrations_frame,
    prepare_results_frame,
    read_raw_tables,
)

# Column order of the joined and merged tables.
MERGED_COLUMNS: tuple[str, ...] = (
    "sample_id",
    "cancer_detected",
    "detection_value",
    "sample_quality",
    "sample_quality_minimum_threshold",
    "sample_status",
    "fail_reason",
    "date_of_run",
    "project_code",
    "study_code",
    "study_cohort_code",
    "subject_id",
    "type",
    "project_name",
    "study_name",
    "study_cohort_name",
    "disease_name",
    "project_manager_name",
)


@dataclass(frozen=True)
class Extracted:
    """The three extracted exports (and, when known, the same rows before deduplication)."""

    projects: DataFrame
    registrations: DataFrame
    results: DataFrame
    prepared: tuple[DataFrame, DataFrame, DataFrame] | None = None

    @staticmethod
    def of(raw: RawTables) -> Extracted:
        prepared = (
            prepare_projects_frame(raw.projects),
            prepare_registrations_frame(raw.registrations),
            prepare_results_frame(raw.results),
        )
        return Extracted(
            projects=dedupe_rows(prepared[0]),
            registrations=dedupe_rows(prepared[1]),
            results=dedupe_rows(prepared[2]),
            prepared=prepared,
        )

    def checkpointed(self) -> Extracted:
        """The same tables written to the session's checkpoint folder, lineage cut.

        Used where several jobs read the extracts, so that deduplication runs once and a
        lost executor does not send the job back to the raw exports.
        """
        return Extracted(
            projects=self.projects.checkpoint(eager=True),
            registrations=self.registrations.checkpoint(eager=True),
            results=self.results.checkpoint(eager=True),
        )


def extracted_tables(spark: SparkSession, data_dir: str) -> Extracted:
    """Extract the three exports of a data folder."""
    return Extracted.of(read_raw_tables(spark, data_dir))


def key_violations_frame(ex: Extracted) -> DataFrame:
    """Every key repeated on a side declared unique, one row per side and key.

    Sides: ``samples`` (sample_id of results), ``subjects`` (sample_id of registrations),
    ``projects`` (cohort key of the registry).  Key columns foreign to a side are NULL.
    """
    null_text = F.lit(None).cast(StringType())
    null_id = F.lit(None).cast(LongType())
    samples = key_violations(ex.results, ["sample_id"]).select(
        F.lit("samples").alias("side"), "sample_id", null_text.alias("project_code"),
        null_text.alias("study_code"), null_text.alias("study_cohort_code"), "copies",
    )
    subjects = key_violations(ex.registrations, ["sample_id"]).select(
        F.lit("subjects").alias("side"), "sample_id", null_text.alias("project_code"),
        null_text.alias("study_code"), null_text.alias("study_cohort_code"), "copies",
    )
    projects = key_violations(ex.projects, list(COHORT_KEY)).select(
        F.lit("projects").alias("side"), null_id.alias("sample_id"), *COHORT_KEY, "copies",
    )
    return samples.unionByName(subjects).unionByName(projects)


def gate_keys(ex: Extracted) -> None:
    """Fail with KeyViolationError when any side declared unique repeats a key."""
    hits = key_violations_frame(ex).limit(5).collect()
    if hits:
        listed = "; ".join(
            f"{r['side']} key {r['sample_id'] if r['side'] != 'projects' else tuple(r[k] for k in COHORT_KEY)}"
            f" x{r['copies']}"
            for r in hits
        )
        raise KeyViolationError(f"repeated keys on a unique join side: {listed}")


def _key_checked_sides(ex: Extracted) -> tuple[DataFrame, DataFrame]:
    """Results and registrations as one row per sample_id with an agreement flag."""
    _, registrations, results = ex.prepared or (ex.projects, ex.registrations, ex.results)
    return rows_by_key(results, ["sample_id"]), rows_by_key(registrations, ["sample_id"])


def guard_keys(df: DataFrame, ex: Extracted) -> DataFrame:
    """``df`` that fails when it runs if any side declared unique repeats a key.

    The check is a scalar subquery evaluated once, before the rows of ``df``, inside the
    same query, over the per-key aggregates that :func:`gated_joined_frame` joins, so
    adaptive execution can share their shuffles with the query.  Use :func:`gate_keys` to
    fail eagerly instead.
    """
    projects = ex.prepared[0] if ex.prepared else ex.projects
    results, registrations = _key_checked_sides(ex)
    hit = F.lit(1).alias("_hit")
    conflicts = (
        results.filter(~F.col(UNIQUE_FLAG)).select(hit)
        .unionByName(registrations.filter(~F.col(UNIQUE_FLAG)).select(hit))
        .unionByName(conflicting_keys(projects, list(COHORT_KEY)).select(hit))
    )
    guard = conflicts.agg(
        F.when(F.count(F.lit(1)) > 0,
               F.raise_error(F.lit("repeated keys on a unique join side; see join_key_violations")))
        .otherwise(F.lit(True))
    ).scalar()
    return df.filter(guard)


def joined_frame(ex: Extracted) -> DataFrame:
    """Results paired with registrations, then left-matched to the registry; values as extracted.

    Deduplicated sides are joined as they are, so repeated keys multiply rows (use
    :func:`gated_joined_frame` for the checked join).
    """
    paired = join_one_to_one(ex.results, ex.registrations, ["sample_id"])
    return join_many_to_one(paired, ex.projects, list(COHORT_KEY)).select(*MERGED_COLUMNS)


def gated_joined_frame(ex: Extracted) -> DataFrame:
    """The joined rows, failing when run if a side declared unique repeats a key.

    Each large side is aggregated once on ``sample_id`` (:func:`rows_by_key`): that single
    shuffle both deduplicates and partitions the side for the join, and the same aggregates
    feed the key check.
    """
    results, registrations = _key_checked_sides(ex)
    # Keeping only keys whose rows agree changes nothing when the guard passes (it fails the
    # query otherwise), and it keeps both per-key aggregates in this plan identical to the
    # ones the guard reads, so their shuffles can be shared.
    paired = join_one_to_one(
        results.filter(F.col(UNIQUE_FLAG)).drop(UNIQUE_FLAG),
        registrations.filter(F.col(UNIQUE_FLAG)).drop(UNIQUE_FLAG),
        ["sample_id"],
    )
    joined = join_many_to_one(paired, ex.projects, list(COHORT_KEY)).select(*MERGED_COLUMNS)
    return guard_keys(joined, ex)


def orphan_frame(joined: DataFrame) -> DataFrame:
    """Joined rows without a project name: unmatched, or matched to a nameless registry row."""
    return joined.filter(F.col("project_name").isNull())


def kept_frame(joined: DataFrame) -> DataFrame:
    """Joined rows with a project name, before repair and parsing."""
    return joined.filter(F.col("project_name").isNotNull())


def invalid_status_frame(joined: DataFrame) -> DataFrame:
    """Kept rows whose status is missing or not exactly a valid status, status unrepaired."""
    status = F.col("sample_status")
    return kept_frame(joined).filter(status.isNull() | ~status.isin(list(VALID_STATUSES)))


def clean_frame(joined: DataFrame) -> DataFrame:
    """Kept rows with the status repaired and the three measures parsed as doubles."""
    return clean_values(kept_frame(joined))


def clean_values(joined: DataFrame) -> DataFrame:
    """Joined rows with the status repaired and the three measures parsed as doubles."""
    return joined.select(
        *[
            parse_decimal(c).alias(c) if c in MEASURE_COLUMNS
            else repair_status(c).alias(c) if c == "sample_status"
            else F.col(c)
            for c in MERGED_COLUMNS
        ]
    )


def merged_from_extracted(ex: Extracted, eager_gate: bool = False) -> DataFrame:
    """The lazy merged table of extracted exports, failing on repeated keys.

    With ``eager_gate`` the keys are checked at once (KeyViolationError); otherwise the
    check runs inside the query that consumes the table.
    """
    if eager_gate:
        gate_keys(ex)
        return clean_frame(joined_frame(ex))
    return clean_frame(gated_joined_frame(ex))


def merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean merged table of a data folder; a query over it fails on repeated keys."""
    return merged_from_extracted(extracted_tables(spark, data_dir))


def merged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean merged table: one row per sample with registration and cohort, status repaired,
    measures parsed; fails on repeated keys."""
    return merged_table(spark, data_dir)


def orphan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject set ``samples_with_empty_project``: joined samples whose cohort has no project name."""
    return orphan_frame(gated_joined_frame(extracted_tables(spark, data_dir)))


def invalid_status_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject set ``samples_with_invalid_status``: kept samples whose status needs repair."""
    return invalid_status_frame(gated_joined_frame(extracted_tables(spark, data_dir)))


def join_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated on a unique join side after extraction (these make the batch job fail)."""
    return key_violations_frame(extracted_tables(spark, data_dir))


# --- expected results as DuckDB SQL ---------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs with them.

_SPACE_CLASS_SQL = r"[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]"


def parse_decimal_sql(column: str) -> str:
    """DuckDB expression of :func:`assayflow.functions.parsing.parse_decimal`."""
    stripped = f"regexp_replace({column}, '^{_SPACE_CLASS_SQL}+|{_SPACE_CLASS_SQL}+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN TRY_CAST({stripped} AS DOUBLE) END"
    )


def parse_run_date_sql(column: str) -> str:
    """DuckDB expression of :func:`assayflow.functions.parsing.parse_run_date` (UTC timestamps)."""
    return (
        f"COALESCE("
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({column}, '%Y-%m-%d') END,"
        f" CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END,"
        f" CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%S') END,"
        f" CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({column}, '%d/%m/%Y') END)"
    )


def repair_status_sql(column: str) -> str:
    return f"CASE WHEN {column} IN ('Finished', 'Running', 'Failed') THEN {column} ELSE 'Unknown' END"


JOINED_CTE_SQL = (
    "WITH xp AS (" + EXTRACT_PROJECTS_SQL + "), xs AS (" + EXTRACT_SUBJECT_SAMPLES_SQL + "), xr AS ("
    + EXTRACT_SAMPLE_RESULTS_SQL + "), joined AS (SELECT r.sample_id, r.cancer_detected, r.detection_value,"
    " r.sample_quality, r.sample_quality_minimum_threshold, r.sample_status, r.fail_reason, r.date_of_run,"
    " s.project_code, s.study_code, s.study_cohort_code, s.subject_id, s.type, p.project_name, p.study_name,"
    " p.study_cohort_name, p.disease_name, p.project_manager_name FROM xr r JOIN xs s ON r.sample_id = s.sample_id"
    " LEFT JOIN xp p ON s.project_code = p.project_code AND s.study_code = p.study_code"
    " AND s.study_cohort_code = p.study_cohort_code)"
)
MERGED_CTE_SQL = (
    JOINED_CTE_SQL + ", merged AS (SELECT sample_id, cancer_detected, "
    + parse_decimal_sql("detection_value") + " AS detection_value, "
    + parse_decimal_sql("sample_quality") + " AS sample_quality, "
    + parse_decimal_sql("sample_quality_minimum_threshold") + " AS sample_quality_minimum_threshold, "
    + repair_status_sql("sample_status") + " AS sample_status, fail_reason, date_of_run, project_code, study_code,"
    " study_cohort_code, subject_id, type, project_name, study_name, study_cohort_name, disease_name,"
    " project_manager_name FROM joined WHERE project_name IS NOT NULL)"
)
MERGED_SAMPLES_SQL = MERGED_CTE_SQL + " SELECT * FROM merged"
ORPHAN_SAMPLES_SQL = JOINED_CTE_SQL + " SELECT * FROM joined WHERE project_name IS NULL"
INVALID_STATUS_SAMPLES_SQL = (
    JOINED_CTE_SQL + " SELECT * FROM joined WHERE project_name IS NOT NULL"
    " AND (sample_status IS NULL OR sample_status NOT IN ('Finished', 'Running', 'Failed'))"
)
JOIN_KEY_VIOLATIONS_SQL = (
    "WITH xp AS (" + EXTRACT_PROJECTS_SQL + "), xs AS (" + EXTRACT_SUBJECT_SAMPLES_SQL + "), xr AS ("
    + EXTRACT_SAMPLE_RESULTS_SQL + ")"
    " SELECT 'samples' AS side, sample_id, NULL::VARCHAR AS project_code, NULL::VARCHAR AS study_code,"
    " NULL::VARCHAR AS study_cohort_code, count(*)::BIGINT AS copies FROM xr GROUP BY sample_id HAVING count(*) > 1"
    " UNION ALL SELECT 'subjects', sample_id, NULL, NULL, NULL, count(*)::BIGINT FROM xs GROUP BY sample_id"
    " HAVING count(*) > 1"
    " UNION ALL SELECT 'projects', NULL::BIGINT, project_code, study_code, study_cohort_code, count(*)::BIGINT"
    " FROM xp GROUP BY project_code, study_code, study_cohort_code HAVING count(*) > 1"
)
