"""Data-quality profiles of the raw exports and of the merged table.

These are the data-quality monitor and plotting numbers: missing counts, surplus copies,
value counts of categorical columns, histograms and box-plot numbers, plus profiles of the
raw exports (tokens and copies as delivered) and header normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from assayflow.functions.headers import clean_column_name
from assayflow.functions.missing import is_missing_token
from assayflow.functions.parsing import is_decimal_text
from assayflow.operators.profile import (
    box_stats,
    duplicate_summary,
    histograms,
    missing_profile as missing_cells,
    token_profile,
    value_counts,
)
from assayflow.plans.extract import (
    DELIVERIES_TABLE,
    DELIVERY_COLUMNS,
    PROJECT_COLUMNS,
    REGISTRATION_COLUMNS,
    RESULT_COLUMNS,
    TOKEN_LIST_SQL,
    EXTRACT_SAMPLE_RESULTS_SQL,
    MEASURE_COLUMNS,
    PROJECTS_TABLE,
    REGISTRATIONS_TABLE,
    RESULTS_TABLE,
    extract_sample_results,
)
from assayflow.plans.merge import MERGED_COLUMNS, MERGED_CTE_SQL, merged_table
from assayflow.sources.files import read_table

RAW_TABLES: tuple[str, ...] = (PROJECTS_TABLE, REGISTRATIONS_TABLE, RESULTS_TABLE, DELIVERIES_TABLE)
HEADER_TABLES: tuple[str, ...] = (PROJECTS_TABLE, REGISTRATIONS_TABLE, RESULTS_TABLE)
CATEGORICAL_COLUMNS: tuple[str, ...] = ("cancer_detected", "sample_status", "type", "disease_name")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the whole merged table, columns with some only."""
    return missing_cells(merged_table(spark, data_dir))


def raw_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real NULLs and missing-value tokens per column of the four raw tables."""
    return _union_all([token_profile(read_table(spark, data_dir, t), t, is_missing_token) for t in RAW_TABLES])


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each raw table, values as stored."""
    return _union_all([duplicate_summary(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


def measure_parse_failures_frame(results: DataFrame) -> DataFrame:
    """Present measure texts that are not decimal numbers, with how many rows hold each."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in MEASURE_COLUMNS])
    return (
        results.select(F.inline(pairs))
        .filter(F.col("value").isNotNull() & ~is_decimal_text(F.col("value")))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def measure_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measure values that do not parse as numbers and so become NULL when merged."""
    return measure_parse_failures_frame(extract_sample_results(spark, data_dir))


def text_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the categorical text columns of the merged table, in one job."""
    return value_counts(merged_table(spark, data_dir), CATEGORICAL_COLUMNS)


def detection_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of detection value between its minimum and maximum."""
    return histograms(merged_table(spark, data_dir), ["detection_value"]).drop("column")


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the three measure columns of the merged table, in one job."""
    return histograms(merged_table(spark, data_dir), list(MEASURE_COLUMNS))


def box_stats_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of detection value per project name."""
    return box_stats(merged_table(spark, data_dir), "detection_value", "project_name")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean name of every column of the three exports, by table and position.

    Header names are table metadata, so this reads only the Parquet footers.
    """
    rows = []
    for table in HEADER_TABLES:
        for position, raw in enumerate(read_table(spark, data_dir, table).columns, start=1):
            rows.append((table, position, raw, clean_column_name(raw)))
    schema = StructType([
        StructField("table", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("raw_name", StringType(), False),
        StructField("clean_name", StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


# --- expected results as DuckDB SQL ---------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs with them.

MISSING_PROFILE_SQL = MERGED_CTE_SQL + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", (count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS missing FROM merged"
    for c in MERGED_COLUMNS
) + ") WHERE missing > 0"

TEXT_VALUE_COUNTS_SQL = MERGED_CTE_SQL + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*)::BIGINT AS rows FROM merged GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)

MEASURE_PARSE_FAILURES_SQL = "WITH xr AS (" + EXTRACT_SAMPLE_RESULTS_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*)::BIGINT AS rows FROM xr WHERE {c} IS NOT NULL"
    f" AND NOT regexp_full_match(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+|"
    f"[\\s\\p{{Z}}\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+$', '', 'g'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    f" GROUP BY {c}"
    for c in MEASURE_COLUMNS
)


def _histogram_sql(column: str, with_name: bool) -> str:
    name = f"'{column}' AS \"column\", " if with_name else ""
    return (
        f"SELECT {name}g.bin::INTEGER AS bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper,"
        f" (SELECT count(*) FROM merged m WHERE m.{column} IS NOT NULL AND ("
        + " + ".join(f"CASE WHEN b.lo + {i} * b.w <= m.{column} THEN 1 ELSE 0 END" for i in range(1, 10))
        + f") = g.bin)::BIGINT AS count"
        f" FROM (SELECT CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END AS lo,"
        f" (CASE WHEN min({column}) = max({column}) THEN max({column}) + 0.5 ELSE max({column}) END"
        f" - CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END) / 10.0 AS w"
        f" FROM merged) b, range(10) g(bin) WHERE b.lo IS NOT NULL"
    )


DETECTION_HISTOGRAM_SQL = MERGED_CTE_SQL + " " + _histogram_sql("detection_value", False)
MEASURE_HISTOGRAMS_SQL = MERGED_CTE_SQL + " " + " UNION ALL ".join(_histogram_sql(c, True) for c in MEASURE_COLUMNS)

BOX_STATS_BY_PROJECT_SQL = MERGED_CTE_SQL + (
    ", q AS (SELECT project_name, count(*)::BIGINT AS n, quantile_cont(detection_value, 0.25) AS q1,"
    " quantile_cont(detection_value, 0.5) AS median, quantile_cont(detection_value, 0.75) AS q3"
    " FROM merged WHERE detection_value IS NOT NULL GROUP BY project_name)"
    " SELECT q.project_name, q.n, q.q1, q.median, q.q3,"
    " min(m.detection_value) FILTER (WHERE m.detection_value >= q.q1 - 1.5 * (q.q3 - q.q1)"
    " AND m.detection_value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,"
    " max(m.detection_value) FILTER (WHERE m.detection_value >= q.q1 - 1.5 * (q.q3 - q.q1)"
    " AND m.detection_value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,"
    " (count(*) FILTER (WHERE NOT (m.detection_value >= q.q1 - 1.5 * (q.q3 - q.q1)"
    " AND m.detection_value <= q.q3 + 1.5 * (q.q3 - q.q1))))::BIGINT AS outliers"
    " FROM q JOIN merged m ON m.project_name = q.project_name AND m.detection_value IS NOT NULL"
    " GROUP BY q.project_name, q.n, q.q1, q.median, q.q3"
)

_RAW_COLUMNS = {
    PROJECTS_TABLE: (PROJECT_COLUMNS, ()),
    REGISTRATIONS_TABLE: (REGISTRATION_COLUMNS, ("sample_id", "subject_id")),
    RESULTS_TABLE: (RESULT_COLUMNS, ("sample_id",)),
    DELIVERIES_TABLE: (DELIVERY_COLUMNS, ("delivery_id", "delivered_at", "sample_id")),
}

RAW_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*)::BIGINT AS rows,"
    f" (count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS nulls,"
    + (f" (count(*) FILTER (WHERE {c} IN {TOKEN_LIST_SQL}))::BIGINT AS tokens," if c not in ids else " 0::BIGINT AS tokens,")
    + f" (count(*) FILTER (WHERE {c} IS NULL)"
    + (f" + count(*) FILTER (WHERE {c} IN {TOKEN_LIST_SQL})" if c not in ids else "")
    + f")::BIGINT AS missing FROM {t}"
    for t, (cols, ids) in _RAW_COLUMNS.items() for c in cols
)

DUPLICATE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t})::BIGINT AS rows,"
    f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows,"
    f" ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS surplus"
    for t in RAW_TABLES
)
