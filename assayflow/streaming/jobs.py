"""Streaming jobs over the result-delivery feed.

Each job reads the feed as a stream, drops redelivered copies across micro-batches and
writes with checkpointed progress, so stopping and restarting it at any point yields the
same final tables.  ``run_*`` functions take explicit paths and run until the available
input is consumed (``trigger(availableNow=True)``); the query functions of
``(spark, data_dir)`` run them on a data folder's feed into a fresh folder under the
session's checkpoint folder and return the final table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from assayflow.functions.missing import null_if_token
from assayflow.functions.parsing import lab_of, parse_decimal, repair_status
from assayflow.operators.isolation_forest import FittedForest, fit_and_score, score_rows
from assayflow.operators.joins import assert_unique, join_many_to_one
from assayflow.plans.deliveries import LATE_AFTER_HOURS, with_lag
from assayflow.plans.extract import (
    COHORT_KEY,
    DELIVERIES_TABLE,
    EXTRACT_PROJECTS_SQL,
    EXTRACT_SUBJECT_SAMPLES_SQL,
    RESULT_COLUMNS,
    TOKEN_LIST_SQL,
)
from assayflow.plans.merge import (
    MERGED_COLUMNS,
    Extracted,
    extracted_tables,
    merged_table,
    parse_decimal_sql,
    parse_run_date_sql,
    repair_status_sql,
)
from assayflow.plans.summaries import cohort_summary_frame
from assayflow.session import fresh_work_dir
from assayflow.sources.versions import write_version
from assayflow.streaming.feed import (
    FEED_SCHEMA,
    batch_writer,
    distinct_feed,
    read_appended,
    read_feed_stream,
    read_latest,
    run_available,
)

DELIVERY_TEXT_COLUMNS: tuple[str, ...] = tuple(c for c in RESULT_COLUMNS if c != "sample_id")
VERSION_ORDER: tuple[str, ...] = ("delivered_at", "delivery_id")
MEASURES: tuple[str, ...] = ("detection_value", "sample_quality", "sample_quality_minimum_threshold")


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output tables."""

    root: str

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


@dataclass(frozen=True)
class StreamOptions:
    """Source pacing shared by the jobs."""

    max_files_per_trigger: int | None = None


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{DELIVERIES_TABLE}.parquet"


def _stream(spark: SparkSession, source: str, options: StreamOptions) -> DataFrame:
    return distinct_feed(read_feed_stream(spark, source, options.max_files_per_trigger))


# --- raw ingestion ----------------------------------------------------------------------------


def run_ingest(spark: SparkSession, source: str, paths: StreamPaths, options: StreamOptions = StreamOptions()
               ) -> DataFrame:
    """Append each distinct delivery once to the raw deliveries table (Parquet file sink).

    The file sink commits every micro-batch in its metadata log together with the
    checkpointed offsets and dedupe state, so a restart neither loses nor repeats a message.
    """
    query = (
        _stream(spark, source, options).writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint())
        .trigger(availableNow=True)
        .start(paths.table("raw_deliveries"))
    )
    run_available(query)
    return spark.read.schema(FEED_SCHEMA).parquet(paths.table("raw_deliveries"))


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a raw table, once per message."""
    return run_ingest(spark, _feed_path(data_dir), StreamPaths(fresh_work_dir(spark, "ingest-deliveries")))


# --- current result per sample ----------------------------------------------------------------

CURRENT_SCHEMA = StructType([*FEED_SCHEMA.fields, StructField("versions", LongType(), True)])


def current_version_stream(stream: DataFrame) -> DataFrame:
    """Per sample: newest version by (delivered_at, delivery_id) and the number of versions.

    A streaming aggregation in update mode: the state holds one row per sample, and each
    micro-batch emits only the samples it changed.
    """
    columns = [c for c in FEED_SCHEMA.fieldNames() if c != "sample_id"]
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in VERSION_ORDER]))
    return (
        stream.filter(F.col("sample_id").isNotNull())
        .groupBy("sample_id")
        .agg(newest.alias("_v"), F.count(F.lit(1)).alias("versions"))
        .select(*[F.col(f"_v.{c}").alias(c) if c != "sample_id" else F.col(c) for c in FEED_SCHEMA.fieldNames()],
                "versions")
        .select(*[null_if_token(c).alias(c) if c in DELIVERY_TEXT_COLUMNS else F.col(c)
                  for c in CURRENT_SCHEMA.fieldNames()])
    )


def run_latest_results(spark: SparkSession, source: str, paths: StreamPaths,
                       options: StreamOptions = StreamOptions()) -> DataFrame:
    """Keep the current-results table keyed by sample_id up to date from the feed."""
    query = (
        current_version_stream(_stream(spark, source, options)).writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint())
        .foreachBatch(batch_writer(paths.table("current_results")))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_latest(spark, paths.table("current_results"), ["sample_id"], CURRENT_SCHEMA)


def stream_latest_result_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current result per sample kept from the feed stream; newer versions replace older ones."""
    return run_latest_results(spark, _feed_path(data_dir), StreamPaths(fresh_work_dir(spark, "latest-results")))


# --- hourly counts ----------------------------------------------------------------------------

HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType(), True),
    StructField("window_end", TimestampType(), True),
    StructField("sample_status", StringType(), True),
    StructField("deliveries", LongType(), True),
])


def hourly_status_stream(stream: DataFrame) -> DataFrame:
    """Deliveries per one-hour arrival window and repaired status (no watermark: nothing dropped)."""
    return (
        stream.groupBy(F.window("delivered_at", "1 hour").alias("w"), repair_status("sample_status").alias("sample_status"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sample_status",
                "deliveries")
    )


def run_hourly_status_counts(spark: SparkSession, source: str, paths: StreamPaths,
                             options: StreamOptions = StreamOptions()) -> DataFrame:
    """Maintain per-hour, per-status delivery counts from the feed."""
    query = (
        hourly_status_stream(_stream(spark, source, options)).writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint())
        .foreachBatch(batch_writer(paths.table("hourly_status_counts")))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_latest(spark, paths.table("hourly_status_counts"), ["window_start", "sample_status"], HOURLY_SCHEMA)


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of delivered results per hour of arrival and repaired status."""
    return run_hourly_status_counts(spark, _feed_path(data_dir), StreamPaths(fresh_work_dir(spark, "hourly-status")))


# --- late-delivery alerts ---------------------------------------------------------------------

LATE_ALERT_SCHEMA = StructType([
    StructField("lab", StringType(), True),
    StructField("window_start", TimestampType(), True),
    StructField("window_end", TimestampType(), True),
    StructField("late_deliveries", LongType(), True),
    StructField("max_lag_hours", DoubleType(), True),
])


def late_alert_stream(stream: DataFrame, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per lab and hour of arrival: deliveries that came more than ``hours`` after their run."""
    late = with_lag(stream).filter(F.col("lag_hours") > F.lit(hours))
    return (
        late.groupBy(lab_of("source_file").alias("lab"), F.window("delivered_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("late_deliveries"), F.max("lag_hours").alias("max_lag_hours"))
        .select("lab", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "late_deliveries", "max_lag_hours")
    )


def run_late_alerts(spark: SparkSession, source: str, paths: StreamPaths,
                    options: StreamOptions = StreamOptions()) -> DataFrame:
    """Maintain late-delivery counts per lab and arrival hour from the feed."""
    query = (
        late_alert_stream(_stream(spark, source, options)).writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint())
        .foreachBatch(batch_writer(paths.table("late_delivery_alerts")))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_latest(spark, paths.table("late_delivery_alerts"), ["lab", "window_start"], LATE_ALERT_SCHEMA)


def stream_late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming counts of deliveries arriving more than five days after their run, per lab and hour."""
    return run_late_alerts(spark, _feed_path(data_dir), StreamPaths(fresh_work_dir(spark, "late-alerts")))


# --- quarantine -------------------------------------------------------------------------------

# Rules a delivered result must pass, as (name, failed condition over the parsed row).
QUARANTINE_RULES: tuple[tuple[str, object], ...] = (
    ("cancer_detected_not_allowed", lambda: F.col("cancer_detected").isNotNull()
        & ~F.col("cancer_detected").isin("Yes", "No")),
    ("detection_value_out_of_range", lambda: F.coalesce(~F.col("detection_value").between(0, 1), F.lit(False))),
    ("sample_id_not_positive", lambda: F.coalesce(F.col("sample_id") <= 0, F.lit(False))),
    ("sample_id_null", lambda: F.col("sample_id").isNull()),
    ("sample_quality_out_of_range", lambda: F.coalesce(~F.col("sample_quality").between(0, 1), F.lit(False))),
    ("threshold_null", lambda: F.col("sample_quality_minimum_threshold").isNull()),
)

CHECKED_SCHEMA = StructType([
    StructField("delivery_id", LongType(), True),
    StructField("delivered_at", TimestampType(), True),
    StructField("source_file", StringType(), True),
    StructField("sample_id", LongType(), True),
    StructField("cancer_detected", StringType(), True),
    StructField("detection_value", StringType(), True),
    StructField("sample_quality", StringType(), True),
    StructField("sample_quality_minimum_threshold", StringType(), True),
    StructField("sample_status", StringType(), True),
    StructField("fail_reason", StringType(), True),
    StructField("date_of_run", StringType(), True),
    StructField("failed_rules", ArrayType(StringType()), True),
    StructField("quarantined", BooleanType(), True),
    *(StructField(f"delivered_{c}", StringType(), True) for c in MEASURES),
])


def checked_deliveries(stream: DataFrame) -> DataFrame:
    """Deliveries with tokens as NULL, measures parsed, status repaired and failed rule names.

    The measures' text stays as ``delivered_<measure>``, to show what broke a rule.
    """
    delivered = [f"delivered_{c}" for c in MEASURES]
    cleaned = stream.select(
        *[null_if_token(c).alias(c) if c in DELIVERY_TEXT_COLUMNS else F.col(c) for c in FEED_SCHEMA.fieldNames()],
        *[F.col(c).alias(d) for c, d in zip(MEASURES, delivered, strict=True)],
    ).select(
        *[parse_decimal(c).alias(c) if c in MEASURES
          else repair_status(c).alias(c) if c == "sample_status" else F.col(c) for c in FEED_SCHEMA.fieldNames()],
        *delivered,
    )
    failed = F.array(*[F.when(cond(), F.lit(name)) for name, cond in QUARANTINE_RULES])
    rules = F.array_sort(F.filter(failed, lambda x: x.isNotNull()))
    return cleaned.withColumn("failed_rules", rules).withColumn("quarantined", F.size("failed_rules") > 0).select(
        *[F.col(c).cast("string").alias(c) if c in MEASURES else F.col(c) for c in CHECKED_SCHEMA.fieldNames()]
    )


def _route(clean_root: str, quarantine_root: str):
    write_clean, write_quarantine = batch_writer(clean_root), batch_writer(quarantine_root)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_clean(batch.filter(~F.col("quarantined")), batch_id)
        write_quarantine(batch.filter(F.col("quarantined")), batch_id)
        batch.unpersist()

    return route


def run_quarantine(spark: SparkSession, source: str, paths: StreamPaths,
                   options: StreamOptions = StreamOptions()) -> DataFrame:
    """Route each distinct delivery to the clean table or, with its failed rules, to quarantine."""
    query = (
        checked_deliveries(_stream(spark, source, options)).writeStream
        .option("checkpointLocation", paths.checkpoint())
        .foreachBatch(_route(paths.table("clean_deliveries"), paths.table("quarantined_deliveries")))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    clean = read_appended(spark, paths.table("clean_deliveries"), CHECKED_SCHEMA)
    held = read_appended(spark, paths.table("quarantined_deliveries"), CHECKED_SCHEMA)
    return clean.unionByName(held).select("delivery_id", "failed_rules", "quarantined")


def stream_quarantine_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered result and route failing ones to a quarantine table."""
    return run_quarantine(spark, _feed_path(data_dir), StreamPaths(fresh_work_dir(spark, "quarantine")))


# --- cohort summary from the feed -------------------------------------------------------------

def run_cohort_summary(spark: SparkSession, source: str, extracted: Extracted, paths: StreamPaths,
                       options: StreamOptions = StreamOptions()) -> DataFrame:
    """Bring the cohort summary up to date with the feed, using each sample's newest delivery.

    The stream keeps the current result of every sample, registered or not.  Once a run has
    consumed its input, these are joined with the registrations (inner, on sample_id) and the
    registry (left, on the cohort key), and the summary is written as a new version.  A sample
    registered after its delivery thus counts from the next run on.
    """
    registrations = extracted.registrations.checkpoint(eager=True)
    registry = extracted.projects.checkpoint(eager=True)
    assert_unique(registrations, ["sample_id"], "subject_samples")
    assert_unique(registry, list(COHORT_KEY), "projects")
    current = run_latest_results(spark, source, paths, options).select("sample_id", *DELIVERY_TEXT_COLUMNS)
    joined = join_many_to_one(current.join(registrations, "sample_id"), registry, list(COHORT_KEY))
    merged = joined.filter(F.col("project_name").isNotNull()).select(
        *[parse_decimal(c).alias(c) if c in MEASURES
          else repair_status(c).alias(c) if c == "sample_status" else F.col(c) for c in MERGED_COLUMNS]
    )
    return write_version(cohort_summary_frame(merged, with_position=False), paths.table("cohort_summary"))


def stream_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort summary kept current from the feed stream, using each sample's newest result."""
    return run_cohort_summary(spark, _feed_path(data_dir), extracted_tables(spark, data_dir),
                              StreamPaths(fresh_work_dir(spark, "stream-cohort-summary")))


# --- anomaly scoring of deliveries ------------------------------------------------------------

def run_anomaly_scoring(spark: SparkSession, source: str, forest: FittedForest, registrations: DataFrame,
                        paths: StreamPaths, options: StreamOptions = StreamOptions()) -> DataFrame:
    """Score every distinct delivery against a fitted forest as it arrives.

    Deliveries are parsed like merged rows, joined (left, static) with registrations for
    the subject, and scored in Arrow batches; ``is_anomaly`` uses the forest's cut-off.
    """
    parsed = _stream(spark, source, options).select(
        "delivery_id", "sample_id",
        *[parse_decimal(null_if_token(c)).alias(c) for c in MEASURES],
    )
    subjects = registrations.select("sample_id", "subject_id").checkpoint(eager=True)
    features = parsed.join(subjects, "sample_id", "left").select(
        "delivery_id", *forest.features, F.col("sample_id").alias("delivered_sample_id"))
    scored = score_rows(features, "delivery_id", forest.features, forest.node_table, forest.rows_per_tree,
                        forest.params, carry=("delivered_sample_id",)).withColumnRenamed("delivered_sample_id",
                                                                                         "sample_id")
    cut = forest.cut
    out = scored.withColumn("is_anomaly", (F.col("score") > F.lit(cut)) if cut is not None else F.lit(False))
    query = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint())
        .trigger(availableNow=True)
        .start(paths.table("scored_deliveries"))
    )
    run_available(query)
    return spark.read.parquet(paths.table("scored_deliveries"))


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivered result with an isolation forest fitted on the merged table."""
    merged = merged_table(spark, data_dir)
    forest, _ = fit_and_score(merged, "sample_id")
    ex = extracted_tables(spark, data_dir)
    return run_anomaly_scoring(spark, _feed_path(data_dir), forest, ex.registrations,
                               StreamPaths(fresh_work_dir(spark, "stream-anomaly-scoring")))


# --- expected results as DuckDB SQL ---------------------------------------------------
# DuckDB statements over views named like the tables: the final tables after the whole feed.

_DISTINCT_SQL = "d AS (SELECT DISTINCT ON (delivery_id) * FROM result_deliveries)"
_NZ_SQL = ", ".join(f"CASE WHEN {c} IN {TOKEN_LIST_SQL} THEN NULL ELSE {c} END AS {c}" for c in DELIVERY_TEXT_COLUMNS)
_CURRENT_SQL = (
    f"{_DISTINCT_SQL}, cur AS (SELECT delivery_id, delivered_at, source_file, sample_id, {_NZ_SQL}, versions FROM"
    " (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY delivered_at DESC, delivery_id DESC) AS rn,"
    " (count(*) OVER (PARTITION BY sample_id))::BIGINT AS versions FROM d WHERE sample_id IS NOT NULL) WHERE rn = 1)"
)
STREAM_INGEST_DELIVERIES_SQL = "SELECT DISTINCT ON (delivery_id) * FROM result_deliveries"
STREAM_LATEST_RESULT_PER_SAMPLE_SQL = f"WITH {_CURRENT_SQL} SELECT * FROM cur"
STREAM_HOURLY_STATUS_COUNTS_SQL = (
    f"WITH {_DISTINCT_SQL} SELECT date_trunc('hour', delivered_at) AS window_start,"
    " date_trunc('hour', delivered_at) + INTERVAL 1 HOUR AS window_end,"
    f" {repair_status_sql('sample_status')} AS sample_status, count(*)::BIGINT AS deliveries FROM d GROUP BY 1, 2, 3"
)
_PARSED_SQL = (
    f"p AS (SELECT delivery_id, sample_id, cancer_detected, {parse_decimal_sql('detection_value')} AS dv,"
    f" {parse_decimal_sql('sample_quality')} AS sq, {parse_decimal_sql('sample_quality_minimum_threshold')} AS th"
    f" FROM (SELECT delivery_id, sample_id, {_NZ_SQL} FROM d))"
)
STREAM_QUARANTINE_DELIVERIES_SQL = (
    f"WITH {_DISTINCT_SQL}, {_PARSED_SQL}, r AS (SELECT delivery_id, list_sort(list_filter(["
    "CASE WHEN cancer_detected IS NOT NULL AND cancer_detected NOT IN ('Yes', 'No') THEN 'cancer_detected_not_allowed' END,"
    " CASE WHEN dv < 0 OR dv > 1 THEN 'detection_value_out_of_range' END,"
    " CASE WHEN sample_id <= 0 THEN 'sample_id_not_positive' END,"
    " CASE WHEN sample_id IS NULL THEN 'sample_id_null' END,"
    " CASE WHEN sq < 0 OR sq > 1 THEN 'sample_quality_out_of_range' END,"
    " CASE WHEN th IS NULL THEN 'threshold_null' END], lambda x: x IS NOT NULL)) AS failed_rules FROM p)"
    " SELECT delivery_id, failed_rules, len(failed_rules) > 0 AS quarantined FROM r"
)
STREAM_COHORT_SUMMARY_SQL = (
    f"WITH {_CURRENT_SQL}, xs AS ({EXTRACT_SUBJECT_SAMPLES_SQL}), xp AS ({EXTRACT_PROJECTS_SQL}),"
    " j AS (SELECT c.sample_id, c.detection_value, c.sample_status, p.project_name, p.study_name,"
    " p.study_cohort_name, s.project_code, s.study_code, s.study_cohort_code FROM cur c JOIN xs s ON c.sample_id ="
    " s.sample_id LEFT JOIN xp p ON s.project_code = p.project_code AND s.study_code = p.study_code"
    " AND s.study_cohort_code = p.study_cohort_code),"
    f" m AS (SELECT sample_id, {parse_decimal_sql('detection_value')} AS detection_value,"
    f" {repair_status_sql('sample_status')} AS sample_status, project_name, study_name, study_cohort_name,"
    " project_code, study_code, study_cohort_code FROM j WHERE project_name IS NOT NULL)"
    " SELECT project_name, study_name, study_cohort_name, project_code, study_code, study_cohort_code,"
    " count(sample_id)::BIGINT AS samples_detected,"
    " (count(*) FILTER (WHERE sample_status = 'Finished'))::BIGINT AS sample_with_status_finished,"
    " (count(*) FILTER (WHERE sample_status = 'Finished'))::DOUBLE / count(*) * 100 AS finished_pct,"
    " min(detection_value) AS lowest_detection_value FROM m"
    " WHERE study_name IS NOT NULL AND study_cohort_name IS NOT NULL GROUP BY ALL"
)
STREAM_LATE_DELIVERY_ALERTS_SQL = (
    f"WITH {_DISTINCT_SQL}, l AS (SELECT split_part(source_file, '/', 1) AS lab, delivered_at,"
    " (epoch_us(delivered_at) - epoch_us(" + parse_run_date_sql("date_of_run") + "::TIMESTAMPTZ)) / 3600000000.0"
    " AS lag FROM d) SELECT lab, date_trunc('hour', delivered_at) AS window_start,"
    " date_trunc('hour', delivered_at) + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS late_deliveries,"
    " max(lag) AS max_lag_hours FROM l WHERE lag > 120 GROUP BY 1, 2, 3"
)
