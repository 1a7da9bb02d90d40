"""Grouped reports over the merged sample table.

Every report is one or two hash aggregations with map-side combine, so a hot cohort or
subject (one may hold a large share of all rows) costs one partial row per task before the
shuffle.  Per-group top-k uses ``row_number() <= k``, which Spark turns into a partial
group limit ahead of the shuffle.  Only results already bounded by the registry (one row
per cohort) are ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.functions.parsing import UNKNOWN_STATUS, parse_run_date, run_month, strip_space
from assayflow.plans.extract import COHORT_KEY
from assayflow.plans.merge import MERGED_COLUMNS, MERGED_CTE_SQL, merged_table, parse_run_date_sql

# Grouping keys of the cohort summary, in output and sort order.
SUMMARY_KEYS: tuple[str, ...] = (
    "project_name",
    "study_name",
    "study_cohort_name",
    "project_code",
    "study_code",
    "study_cohort_code",
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _is(col: str, value: str) -> Column:
    return F.col(col).eqNullSafe(F.lit(value))


def _rate(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator)


# --- cohort and project summaries ------------------------------------------------------


def cohort_summary_frame(merged: DataFrame, with_position: bool = True) -> DataFrame:
    """Per six-part cohort key: samples, finished count and share, lowest detection value.

    ``samples_detected`` counts all rows of the cohort, whatever ``cancer_detected`` says;
    ``Unknown`` statuses stay in the denominator of ``finished_pct``.  Rows with a NULL key
    part are left out.  ``position`` numbers the rows in ascending key order (code point
    order); the ordered result has one row per registry cohort, so it is small.
    """
    keys = list(SUMMARY_KEYS)
    summary = (
        merged.na.drop(how="any", subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("sample_id").alias("samples_detected"),
            _count_if(_is("sample_status", "Finished")).alias("sample_with_status_finished"),
            F.count(F.lit(1)).alias("_rows"),
            F.min("detection_value").alias("lowest_detection_value"),
        )
        .withColumn("finished_pct", F.col("sample_with_status_finished") / F.col("_rows") * F.lit(100.0))
    )
    columns = [*keys, "samples_detected", "sample_with_status_finished", "finished_pct", "lowest_detection_value"]
    if not with_position:
        return summary.select(*columns)
    order = Window.orderBy(*[F.col(k).asc() for k in keys])
    return summary.select(F.row_number().over(order).cast("long").alias("position"), *columns)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cohort summary of merged samples, numbered in key order."""
    return cohort_summary_frame(merged_table(spark, data_dir))


def project_summary_frame(merged: DataFrame) -> DataFrame:
    """The cohort summary rolled up to (project_code, project_name), plus distinct subjects."""
    return (
        merged.groupBy("project_code", "project_name")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            _count_if(_is("sample_status", "Finished")).alias("finished"),
            F.min("detection_value").alias("lowest_detection_value"),
            F.countDistinct("subject_id").alias("subjects"),
        )
        .select(
            "project_code", "project_name", "samples", "finished",
            (F.lit(100.0) * F.col("finished") / F.col("samples")).alias("finished_pct"),
            "lowest_detection_value", "subjects",
        )
    )


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort summary rolled up to projects."""
    return project_summary_frame(merged_table(spark, data_dir))


def disease_summary_frame(merged: DataFrame) -> DataFrame:
    """Per disease (NULL its own group): samples, subjects, calls, detections, rate, mean value."""
    called = F.col("cancer_detected").isin("Yes", "No")
    return (
        merged.groupBy("disease_name")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.countDistinct("subject_id").alias("subjects"),
            _count_if(called).alias("called"),
            _count_if(_is("cancer_detected", "Yes")).alias("detected"),
            F.avg("detection_value").alias("mean_detection_value"),
        )
        .select(
            "disease_name", "samples", "subjects", "called", "detected",
            _rate(F.col("detected"), F.col("called")).alias("detection_rate"), "mean_detection_value",
        )
    )


def disease_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-disease samples, subjects, detected calls and detection rate among called samples."""
    return disease_summary_frame(merged_table(spark, data_dir))


def status_by_cohort_frame(merged: DataFrame) -> DataFrame:
    """Long-form counts of repaired statuses per cohort key (no zero rows)."""
    return merged.groupBy(*COHORT_KEY, "sample_status").agg(F.count(F.lit(1)).alias("samples"))


def status_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired status counts per cohort."""
    return status_by_cohort_frame(merged_table(spark, data_dir))


def detection_rate_by_cohort_frame(merged: DataFrame) -> DataFrame:
    """Per cohort key: samples, called (exactly Yes or No), detected (Yes), detected / called."""
    return (
        merged.groupBy(*COHORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            _count_if(F.col("cancer_detected").isin("Yes", "No")).alias("called"),
            _count_if(_is("cancer_detected", "Yes")).alias("detected"),
        )
        .withColumn("detection_rate", _rate(F.col("detected"), F.col("called")))
    )


def detection_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of called samples with cancer detected, per cohort."""
    return detection_rate_by_cohort_frame(merged_table(spark, data_dir))


def low_quality_rate_by_cohort_frame(merged: DataFrame) -> DataFrame:
    """Per cohort key: rows, rows with both quality values, rows strictly below threshold, rate."""
    q, t = F.col("sample_quality"), F.col("sample_quality_minimum_threshold")
    assessed = q.isNotNull() & t.isNotNull()
    return (
        merged.groupBy(*COHORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            _count_if(assessed).alias("assessed"),
            _count_if(assessed & (q < t)).alias("low"),
        )
        .withColumn("low_rate", _rate(F.col("low"), F.col("assessed")))
    )


def low_quality_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, the share of assessed samples below their run's quality threshold."""
    return low_quality_rate_by_cohort_frame(merged_table(spark, data_dir))


def sample_type_summary_frame(merged: DataFrame) -> DataFrame:
    """Per cohort key and material (exact text): samples, finished runs, detected calls."""
    return merged.groupBy(*COHORT_KEY, "type").agg(
        F.count(F.lit(1)).alias("samples"),
        _count_if(_is("sample_status", "Finished")).alias("finished"),
        _count_if(_is("cancer_detected", "Yes")).alias("detected"),
    )


def sample_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and sample material: samples, finished runs and detected calls."""
    return sample_type_summary_frame(merged_table(spark, data_dir))


def missing_profile_by_cohort_frame(merged: DataFrame) -> DataFrame:
    """Per cohort key and column: NULL cells where above zero, beside the cohort's row count."""
    aggs = [F.count(F.lit(1)).alias("samples")] + [
        _count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(merged.columns)
    ]
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(merged.columns)
    ])
    return (
        merged.groupBy(*COHORT_KEY)
        .agg(*aggs)
        .select(*COHORT_KEY, "samples", F.inline(pairs))
        .filter(F.col("missing") > 0)
        .select(*COHORT_KEY, "column", "missing", "samples")
    )


def missing_profile_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per cohort and column of the merged table."""
    return missing_profile_by_cohort_frame(merged_table(spark, data_dir))


# --- approximate aggregates for large cohorts -------------------------------------------------


def approx_detection_quantiles_by_cohort_frame(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per cohort key: exact count and approximate 25/50/75/90th percentiles of detection value.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about n / accuracy), so
    a cohort holding a large share of rows needs no more memory than a small one.
    """
    quantiles = F.percentile_approx("detection_value", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        merged.filter(F.col("detection_value").isNotNull())
        .groupBy(*COHORT_KEY)
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
        .select(
            *COHORT_KEY, "n",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"),
        )
    )


def approx_detection_quantiles_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of detection value per cohort."""
    return approx_detection_quantiles_by_cohort_frame(merged_table(spark, data_dir))


def approx_distinct_subjects_by_cohort_frame(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cohort key: exact sample count and a HyperLogLog++ estimate of distinct subjects."""
    return merged.groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.approx_count_distinct("subject_id", rsd).cast("long").alias("subjects_approx"),
    )


def approx_distinct_subjects_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct subjects per cohort beside the exact sample count."""
    return approx_distinct_subjects_by_cohort_frame(merged_table(spark, data_dir))


# --- rankings ---------------------------------------------------------------------------------


def top_cohorts_by_samples_frame(merged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cohorts with the most merged samples, ranked, ties by key."""
    counts = merged.groupBy(*COHORT_KEY, "study_cohort_name").agg(F.count(F.lit(1)).alias("samples"))
    order = [F.col("samples").desc(), *[F.col(k).asc() for k in COHORT_KEY]]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *COHORT_KEY, "study_cohort_name", "samples",
    )


def top_cohorts_by_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cohorts with the most merged samples."""
    return top_cohorts_by_samples_frame(merged_table(spark, data_dir))


def latest_run_per_cohort_frame(merged: DataFrame) -> DataFrame:
    """Per cohort key, the sample with the latest parsed run date (ties: smallest sample_id)."""
    dated = merged.select(*COHORT_KEY, "sample_id", "date_of_run", parse_run_date("date_of_run").alias("run_at"))
    order = Window.partitionBy(*COHORT_KEY).orderBy(F.col("run_at").desc(), F.col("sample_id").asc())
    return (
        dated.filter(F.col("run_at").isNotNull())
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == 1)
        .select(*COHORT_KEY, "sample_id", "date_of_run", "run_at")
    )


def latest_run_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cohort, its most recently run sample."""
    return latest_run_per_cohort_frame(merged_table(spark, data_dir))


def top_detection_per_cohort_frame(merged: DataFrame, n: int = 3) -> DataFrame:
    """Per cohort key, the ``n`` highest detection values (ties: smallest sample_id first)."""
    order = Window.partitionBy(*COHORT_KEY).orderBy(F.col("detection_value").desc(), F.col("sample_id").asc())
    return (
        merged.filter(F.col("detection_value").isNotNull())
        .select(*COHORT_KEY, "sample_id", "detection_value")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(*COHORT_KEY, "rank", "sample_id", "detection_value")
    )


def top_detection_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cohort, the three samples with the highest detection values."""
    return top_detection_per_cohort_frame(merged_table(spark, data_dir))


def fail_reason_top_frame(merged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent failure reasons, compared without case and surrounding space."""
    reason = F.lower(strip_space("fail_reason"))
    counts = (
        merged.filter(F.col("fail_reason").isNotNull())
        .select(reason.alias("reason"))
        .filter(F.col("reason") != "")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("reason").asc()]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "reason", "rows"
    )


def fail_reason_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent failure reasons among merged samples."""
    return fail_reason_top_frame(merged_table(spark, data_dir))


# --- time series ------------------------------------------------------------------------------


def cohort_monthly_finished_trend_frame(merged: DataFrame) -> DataFrame:
    """Per cohort key and run month: samples, finished share, and running totals over months.

    The running totals are a window over the already aggregated (cohort, month) rows.
    """
    monthly = (
        merged.select(*COHORT_KEY, "sample_status", run_month("date_of_run").alias("month"))
        .filter(F.col("month").isNotNull())
        .groupBy(*COHORT_KEY, "month")
        .agg(F.count(F.lit(1)).alias("samples"), _count_if(_is("sample_status", "Finished")).alias("finished"))
    )
    running = Window.partitionBy(*COHORT_KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        monthly.withColumn("cum_samples", F.sum("samples").over(running))
        .withColumn("cum_finished", F.sum("finished").over(running))
        .select(
            *COHORT_KEY, "month", "samples", "finished",
            (F.lit(100.0) * F.col("finished") / F.col("samples")).alias("finished_pct"),
            "cum_samples", "cum_finished",
            (F.lit(100.0) * F.col("cum_finished") / F.col("cum_samples")).alias("cum_pct"),
        )
    )


def cohort_monthly_finished_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and run month: samples and finished share, with running totals."""
    return cohort_monthly_finished_trend_frame(merged_table(spark, data_dir))


def monthly_run_throughput_frame(merged: DataFrame) -> DataFrame:
    """Samples per run month (NULL month for unparseable dates) by repaired status."""
    return (
        merged.select("sample_status", run_month("date_of_run").alias("month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            _count_if(_is("sample_status", "Finished")).alias("finished"),
            _count_if(_is("sample_status", "Running")).alias("running"),
            _count_if(_is("sample_status", "Failed")).alias("failed"),
            _count_if(_is("sample_status", UNKNOWN_STATUS)).alias("unknown"),
        )
    )


def monthly_run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples run per calendar month, by repaired status."""
    return monthly_run_throughput_frame(merged_table(spark, data_dir))


def unparseable_run_dates_frame(merged: DataFrame) -> DataFrame:
    """Distinct run-date texts that no accepted form reads, with their row counts."""
    return (
        merged.filter(F.col("date_of_run").isNotNull() & parse_run_date("date_of_run").isNull())
        .groupBy("date_of_run")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unparseable_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-date texts in the merged table that no accepted date form can read."""
    return unparseable_run_dates_frame(merged_table(spark, data_dir))


# --- subjects ---------------------------------------------------------------------------------


def subject_rollup_frame(merged: DataFrame) -> DataFrame:
    """Per subject: samples, distinct cohorts, detected calls, finished runs, first and last run."""
    run_at = parse_run_date("date_of_run")
    return merged.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.countDistinct(*COHORT_KEY).alias("cohorts"),
        _count_if(_is("cancer_detected", "Yes")).alias("detected"),
        _count_if(_is("sample_status", "Finished")).alias("finished"),
        F.min(run_at).alias("first_run"),
        F.max(run_at).alias("last_run"),
    )


def subject_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: samples, cohorts, detected calls, finished runs, first and last run."""
    return subject_rollup_frame(merged_table(spark, data_dir))


def subject_discordant_results_frame(merged: DataFrame) -> DataFrame:
    """Subjects with at least one sample called Yes and at least one called No."""
    return (
        merged.groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            _count_if(_is("cancer_detected", "Yes")).alias("yes_samples"),
            _count_if(_is("cancer_detected", "No")).alias("no_samples"),
        )
        .filter((F.col("yes_samples") > 0) & (F.col("no_samples") > 0))
    )


def subject_discordant_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects whose samples disagree: at least one detected and one not detected."""
    return subject_discordant_results_frame(merged_table(spark, data_dir))


# --- expected results as DuckDB SQL ---------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs with them.

_KEY = "project_code, study_code, study_cohort_code"
_RUN_AT = parse_run_date_sql("date_of_run")
_MONTH = f"CAST(date_trunc('month', {_RUN_AT}) AS DATE)"

COHORT_SUMMARY_SQL = MERGED_CTE_SQL + (
    " SELECT (row_number() OVER (ORDER BY project_name, study_name, study_cohort_name, project_code, study_code,"
    " study_cohort_code))::BIGINT AS position, project_name, study_name, study_cohort_name, project_code,"
    " study_code, study_cohort_code, count(sample_id)::BIGINT AS samples_detected,"
    " count(*) FILTER (WHERE sample_status = 'Finished')::BIGINT AS sample_with_status_finished,"
    " count(*) FILTER (WHERE sample_status = 'Finished')::DOUBLE / count(*) * 100 AS finished_pct,"
    " min(detection_value) AS lowest_detection_value FROM merged"
    " WHERE project_name IS NOT NULL AND study_name IS NOT NULL AND study_cohort_name IS NOT NULL"
    " AND project_code IS NOT NULL AND study_code IS NOT NULL AND study_cohort_code IS NOT NULL"
    " GROUP BY project_name, study_name, study_cohort_name, project_code, study_code, study_cohort_code"
)
PROJECT_SUMMARY_SQL = MERGED_CTE_SQL + (
    " SELECT project_code, project_name, count(*)::BIGINT AS samples,"
    " count(*) FILTER (WHERE sample_status = 'Finished')::BIGINT AS finished,"
    " 100.0 * count(*) FILTER (WHERE sample_status = 'Finished') / count(*) AS finished_pct,"
    " min(detection_value) AS lowest_detection_value, count(DISTINCT subject_id)::BIGINT AS subjects"
    " FROM merged GROUP BY project_code, project_name"
)
DISEASE_SUMMARY_SQL = MERGED_CTE_SQL + (
    " SELECT disease_name, count(*)::BIGINT AS samples, count(DISTINCT subject_id)::BIGINT AS subjects,"
    " count(*) FILTER (WHERE cancer_detected IN ('Yes', 'No'))::BIGINT AS called,"
    " count(*) FILTER (WHERE cancer_detected = 'Yes')::BIGINT AS detected,"
    " CASE WHEN count(*) FILTER (WHERE cancer_detected IN ('Yes', 'No')) > 0 THEN count(*) FILTER (WHERE cancer_detected = 'Yes')::DOUBLE"
    " / count(*) FILTER (WHERE cancer_detected IN ('Yes', 'No')) END AS detection_rate,"
    " avg(detection_value) AS mean_detection_value FROM merged GROUP BY disease_name"
)
STATUS_BY_COHORT_SQL = MERGED_CTE_SQL + (
    f" SELECT {_KEY}, sample_status, count(*)::BIGINT AS samples FROM merged GROUP BY {_KEY}, sample_status"
)
DETECTION_RATE_BY_COHORT_SQL = MERGED_CTE_SQL + (
    f" SELECT {_KEY}, count(*)::BIGINT AS samples, count(*) FILTER (WHERE cancer_detected IN ('Yes', 'No'))::BIGINT AS called,"
    " count(*) FILTER (WHERE cancer_detected = 'Yes')::BIGINT AS detected,"
    " CASE WHEN count(*) FILTER (WHERE cancer_detected IN ('Yes', 'No')) > 0 THEN count(*) FILTER (WHERE cancer_detected = 'Yes')::DOUBLE"
    f" / count(*) FILTER (WHERE cancer_detected IN ('Yes', 'No')) END AS detection_rate FROM merged GROUP BY {_KEY}"
)
LOW_QUALITY_RATE_BY_COHORT_SQL = MERGED_CTE_SQL + (
    f" SELECT {_KEY}, count(*)::BIGINT AS samples,"
    " count(*) FILTER (WHERE sample_quality IS NOT NULL AND sample_quality_minimum_threshold IS NOT NULL)::BIGINT AS assessed,"
    " count(*) FILTER (WHERE sample_quality < sample_quality_minimum_threshold)::BIGINT AS low,"
    " CASE WHEN count(*) FILTER (WHERE sample_quality IS NOT NULL AND sample_quality_minimum_threshold IS NOT NULL) > 0"
    " THEN count(*) FILTER (WHERE sample_quality < sample_quality_minimum_threshold)::DOUBLE"
    " / count(*) FILTER (WHERE sample_quality IS NOT NULL AND sample_quality_minimum_threshold IS NOT NULL) END AS low_rate"
    f" FROM merged GROUP BY {_KEY}"
)
SAMPLE_TYPE_SUMMARY_SQL = MERGED_CTE_SQL + (
    f" SELECT {_KEY}, type, count(*)::BIGINT AS samples, count(*) FILTER (WHERE sample_status = 'Finished')::BIGINT AS finished,"
    f" count(*) FILTER (WHERE cancer_detected = 'Yes')::BIGINT AS detected FROM merged GROUP BY {_KEY}, type"
)
TOP_COHORTS_BY_SAMPLES_SQL = MERGED_CTE_SQL + (
    f", c AS (SELECT {_KEY}, study_cohort_name, count(*)::BIGINT AS samples FROM merged"
    f" GROUP BY {_KEY}, study_cohort_name)"
    f" SELECT * FROM (SELECT (row_number() OVER (ORDER BY samples DESC, {_KEY}))::INTEGER AS rank, {_KEY},"
    " study_cohort_name, samples FROM c) WHERE rank <= 10"
)
LATEST_RUN_PER_COHORT_SQL = MERGED_CTE_SQL + (
    f", d AS (SELECT {_KEY}, sample_id, date_of_run, {_RUN_AT} AS run_at FROM merged)"
    f" SELECT {_KEY}, sample_id, date_of_run, run_at FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY}"
    " ORDER BY run_at DESC, sample_id) AS rn FROM d WHERE run_at IS NOT NULL) WHERE rn = 1"
)
TOP_DETECTION_PER_COHORT_SQL = MERGED_CTE_SQL + (
    f" SELECT {_KEY}, rank, sample_id, detection_value FROM (SELECT {_KEY}, sample_id, detection_value,"
    f" (row_number() OVER (PARTITION BY {_KEY} ORDER BY detection_value DESC, sample_id))::INTEGER AS rank"
    " FROM merged WHERE detection_value IS NOT NULL) WHERE rank <= 3"
)
_STRIP_SQL = r"regexp_replace(fail_reason, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g')"
FAIL_REASON_TOP_SQL = MERGED_CTE_SQL + (
    f", r AS (SELECT lower({_STRIP_SQL}) AS reason FROM merged WHERE fail_reason IS NOT NULL),"
    " c AS (SELECT reason, count(*)::BIGINT AS rows FROM r WHERE reason <> '' GROUP BY reason)"
    " SELECT * FROM (SELECT (row_number() OVER (ORDER BY rows DESC, reason))::INTEGER AS rank, reason, rows"
    " FROM c) WHERE rank <= 10"
)
COHORT_MONTHLY_FINISHED_TREND_SQL = MERGED_CTE_SQL + (
    f", m AS (SELECT {_KEY}, {_MONTH} AS month, count(*)::BIGINT AS samples,"
    " count(*) FILTER (WHERE sample_status = 'Finished')::BIGINT AS finished FROM merged"
    f" WHERE {_RUN_AT} IS NOT NULL GROUP BY ALL),"
    f" c AS (SELECT *, (sum(samples) OVER w)::BIGINT AS cum_samples, (sum(finished) OVER w)::BIGINT AS cum_finished"
    f" FROM m WINDOW w AS (PARTITION BY {_KEY} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
    f" SELECT {_KEY}, month, samples, finished, 100.0 * finished / samples AS finished_pct, cum_samples,"
    " cum_finished, 100.0 * cum_finished / cum_samples AS cum_pct FROM c"
)
MONTHLY_RUN_THROUGHPUT_SQL = MERGED_CTE_SQL + (
    f" SELECT {_MONTH} AS month, count(*)::BIGINT AS samples,"
    " count(*) FILTER (WHERE sample_status = 'Finished')::BIGINT AS finished, count(*) FILTER (WHERE sample_status = 'Running')::BIGINT AS running,"
    " count(*) FILTER (WHERE sample_status = 'Failed')::BIGINT AS failed, count(*) FILTER (WHERE sample_status = 'Unknown')::BIGINT AS unknown"
    " FROM merged GROUP BY 1"
)
UNPARSEABLE_RUN_DATES_SQL = MERGED_CTE_SQL + (
    f" SELECT date_of_run, count(*)::BIGINT AS rows FROM merged WHERE date_of_run IS NOT NULL AND {_RUN_AT} IS NULL"
    " GROUP BY date_of_run"
)
SUBJECT_ROLLUP_SQL = MERGED_CTE_SQL + (
    " SELECT subject_id, count(*)::BIGINT AS samples,"
    " count(DISTINCT (project_code, study_code, study_cohort_code))::BIGINT AS cohorts,"
    " count(*) FILTER (WHERE cancer_detected = 'Yes')::BIGINT AS detected, count(*) FILTER (WHERE sample_status = 'Finished')::BIGINT AS finished,"
    f" min({_RUN_AT}) AS first_run, max({_RUN_AT}) AS last_run FROM merged GROUP BY subject_id"
)
SUBJECT_DISCORDANT_RESULTS_SQL = MERGED_CTE_SQL + (
    " SELECT subject_id, count(*)::BIGINT AS samples, count(*) FILTER (WHERE cancer_detected = 'Yes')::BIGINT AS yes_samples,"
    " count(*) FILTER (WHERE cancer_detected = 'No')::BIGINT AS no_samples FROM merged GROUP BY subject_id"
    " HAVING count(*) FILTER (WHERE cancer_detected = 'Yes') > 0 AND count(*) FILTER (WHERE cancer_detected = 'No') > 0"
)
MISSING_PROFILE_BY_COHORT_SQL = MERGED_CTE_SQL + (
    f", c AS (SELECT {_KEY}, count(*)::BIGINT AS samples, "
    + ", ".join(f"(count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS m_{c}" for c in MERGED_COLUMNS)
    + f" FROM merged GROUP BY {_KEY}) SELECT * FROM ("
    + " UNION ALL ".join(f"SELECT {_KEY}, '{c}' AS \"column\", m_{c} AS missing, samples FROM c" for c in MERGED_COLUMNS)
    + ") WHERE missing > 0"
)
