"""Watching the assay: how its measures shift from month to month, and how well labs agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.functions.missing import null_if_token
from assayflow.functions.parsing import lab_of, parse_decimal, run_month
from assayflow.operators.ranks import running_totals
from assayflow.plans.extract import DELIVERIES_TABLE, MEASURE_COLUMNS, TOKEN_LIST_SQL
from assayflow.plans.merge import MERGED_CTE_SQL, merged_table, parse_decimal_sql, parse_run_date_sql
from assayflow.session import checkpoint_root
from assayflow.sources.files import read_table


def measure_drift_frame(merged: DataFrame) -> DataFrame:
    """Per measure column and run month: samples, the month before it, and the drift between the two.

    Drift is the greatest difference, over all values, of the shares of samples at or below a value.
    Each month's values count for its own drift and for that of the month after it.
    """
    checkpoint_root(merged.sparkSession)
    measures = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in MEASURE_COLUMNS))
    values = (
        merged.select(run_month("date_of_run").alias("month"), F.inline(measures)).where("month is not null and value is not null")
        .groupBy("column", "month", "value").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    )
    by_month = Window.partitionBy("column").orderBy("month")
    months = values.groupBy("column", "month").agg(F.sum("rows").alias("samples")).withColumns({
        "previous_month": F.lag("month").over(by_month), "_next": F.lead("month").over(by_month)})
    uses = F.array(F.struct("month", F.col("rows").alias("now"), F.lit(0).cast("long").alias("before")),
                   F.struct(F.col("_next").alias("month"), F.lit(0).cast("long").alias("now"), F.col("rows").alias("before")))
    compared = values.join(months.select("column", "month", "_next"), ["column", "month"]).select("column", "value", F.inline(uses))
    at = running_totals(compared.where("month is not null"), ["column", "month"], "value", {"now": F.sum("now"), "before": F.sum("before")})
    share = lambda x: (F.col(f"{x}_below") + F.col(x)) / F.col(f"{x}_all")
    drift = at.where("before_all > 0").groupBy("column", "month").agg(F.max(F.abs(share("now") - share("before"))).alias("drift"))
    return months.join(drift, ["column", "month"], "left").select("column", "month", "samples", "previous_month", "drift")


def measure_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distribution of each measure moves from one run month to the next."""
    return measure_drift_frame(merged_table(spark, data_dir))


def lab_agreement_frame(deliveries: DataFrame) -> DataFrame:
    """Per pair of labs with samples in common: how their newest values and calls of these compare.

    The feed is shuffled once, by sample; a sample's list holds one entry per lab.
    """
    newest = F.max_by(F.struct(parse_decimal(null_if_token("detection_value")).alias("value"), F.col("cancer_detected").alias("call")),
                      F.struct("delivered_at", "delivery_id"))
    by_lab = (
        deliveries.where("sample_id is not null")
        .select("sample_id", lab_of("source_file").alias("lab"), "detection_value", "cancer_detected", "delivered_at", "delivery_id")
        .repartition("sample_id").groupBy("sample_id", "lab").agg(newest.alias("of"))
    )
    labs = F.array_sort(F.collect_list(F.struct("lab", "of.value", "of.call")))
    pairs = F.flatten(F.transform("labs", lambda a: F.transform(
        F.filter("labs", lambda b: b["lab"] > a["lab"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    a, b = F.col("a.value"), F.col("b.value")
    measured = a.isNotNull() & b.isNotNull()
    outcome = lambda x, y: F.count_if((F.col("a.call") == x) & (F.col("b.call") == y))
    return (
        by_lab.groupBy("sample_id").agg(labs.alias("labs")).select(F.inline(pairs))
        .groupBy(F.col("a.lab").alias("lab_a"), F.col("b.lab").alias("lab_b")).agg(
            F.count(F.lit(1)).alias("samples"), F.count_if(measured).alias("measured"),
            F.avg(F.when(measured, a)).alias("mean_a"), F.avg(F.when(measured, b)).alias("mean_b"),
            F.avg(F.abs(a - b)).alias("mean_abs_difference"),
            outcome("Yes", "Yes").alias("both_yes"), outcome("No", "No").alias("both_no"),
            outcome("Yes", "No").alias("only_a_yes"), outcome("No", "Yes").alias("only_b_yes"))
    )


def lab_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each pair of labs agrees on the samples that both have measured."""
    return lab_agreement_frame(read_table(spark, data_dir, DELIVERIES_TABLE))


# --- expected results as DuckDB SQL ---------------------------------------------------

MEASURE_DRIFT_BY_MONTH_SQL = MERGED_CTE_SQL + ", v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS c, date_trunc('month', {parse_run_date_sql('date_of_run')})::DATE AS m, {c} AS x FROM merged" for c in MEASURE_COLUMNS
) + """), w AS (SELECT * FROM v WHERE m IS NOT NULL AND x IS NOT NULL),
 k AS (SELECT c, m, count(*)::BIGINT AS n, lag(m) OVER (PARTITION BY c ORDER BY m) AS p, lag(count(*)) OVER (PARTITION BY c ORDER BY m) AS q FROM w GROUP BY c, m),
 u AS (SELECT k.c, k.m, w.x, (w.m = k.m)::INT AS a, (w.m = k.p)::INT AS b FROM k JOIN w ON w.c = k.c AND w.m IN (k.m, k.p) WHERE k.p IS NOT NULL),
 s AS (SELECT c, m, sum(a) OVER o AS a, sum(b) OVER o AS b FROM u WINDOW o AS (PARTITION BY c, m ORDER BY x RANGE UNBOUNDED PRECEDING)),
 d AS (SELECT s.c, s.m, max(abs(s.a / k.n - s.b / k.q)) AS drift FROM s JOIN k ON s.c = k.c AND s.m = k.m GROUP BY s.c, s.m)
SELECT k.c AS "column", k.m AS month, k.n AS samples, k.p AS previous_month, d.drift FROM k LEFT JOIN d ON k.c = d.c AND k.m = d.m"""

_VALUE_SQL = parse_decimal_sql(f"(CASE WHEN detection_value NOT IN {TOKEN_LIST_SQL} THEN detection_value END)")
LAB_AGREEMENT_SQL = f"""WITH d AS (SELECT sample_id, split_part(source_file, '/', 1) AS lab, {_VALUE_SQL} AS v, cancer_detected AS c FROM result_deliveries
 WHERE sample_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sample_id, split_part(source_file, '/', 1) ORDER BY delivered_at DESC, delivery_id DESC) = 1)
SELECT a.lab AS lab_a, b.lab AS lab_b, count(*)::BIGINT AS samples, count(a.v + b.v)::BIGINT AS measured,
 avg(a.v) FILTER (WHERE b.v IS NOT NULL) AS mean_a, avg(b.v) FILTER (WHERE a.v IS NOT NULL) AS mean_b, avg(abs(a.v - b.v)) AS mean_abs_difference,
 (count(*) FILTER (WHERE a.c = 'Yes' AND b.c = 'Yes'))::BIGINT AS both_yes, (count(*) FILTER (WHERE a.c = 'No' AND b.c = 'No'))::BIGINT AS both_no,
 (count(*) FILTER (WHERE a.c = 'Yes' AND b.c = 'No'))::BIGINT AS only_a_yes, (count(*) FILTER (WHERE a.c = 'No' AND b.c = 'Yes'))::BIGINT AS only_b_yes
FROM d a JOIN d b ON a.sample_id = b.sample_id AND a.lab < b.lab GROUP BY ALL"""
