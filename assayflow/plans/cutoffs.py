"""How well the detection value separates detected from undetected samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.plans.merge import MERGED_CTE_SQL, merged_table
from assayflow.session import checkpoint_root


def _exact(count: Column | str) -> Column:
    """A count as a decimal, so that products of two counts stay exact."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def detection_cutoff_frame(merged: DataFrame) -> DataFrame:
    """Per disease: samples called Yes and No, AUC of the detection value, and the best cut-off.

    At a cut-off, samples with at least that value count as positive.  The best one has the
    greatest sum of sensitivity and specificity, the lowest of equal ones.  Without samples of
    both calls these figures are NULL.

    Calls are counted per value first.  The values are then dealt into ranges, and running
    counts add up within a range and over the ranges' totals, so no task holds a whole disease.
    """
    checkpoint_root(merged.sparkSession)
    call = F.col("cancer_detected")
    values = (
        merged.where(F.col("detection_value").isNotNull() & call.isin("Yes", "No"))
        .groupBy("disease_name", F.col("detection_value").alias("cutoff"))
        .agg(F.count_if(call == "Yes").alias("yes"), F.count_if(call == "No").alias("no"))
        .repartitionByRange("disease_name", "cutoff").withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    whole = Window.partitionBy("disease")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        values.groupBy(F.col("disease_name").alias("disease"), "part").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        .select("disease", F.col("part").alias("of_part"),
                F.sum("yes").over(whole).alias("yes_samples"), F.sum("no").over(whole).alias("no_samples"),
                F.coalesce(F.sum("yes").over(earlier), F.lit(0)).alias("yes_earlier"),
                F.coalesce(F.sum("no").over(earlier), F.lit(0)).alias("no_earlier"))
    )
    lower = Window.partitionBy("disease_name", "part").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    below = lambda name: F.col(f"{name}_earlier") + F.coalesce(F.col(f"{name}_lower"), F.lit(0))
    at = (
        values.withColumns({f"{n}_lower": F.sum(n).over(lower) for n in ("yes", "no")})
        .join(parts, F.col("disease_name").eqNullSafe(F.col("disease")) & (F.col("part") == F.col("of_part")))
        .withColumns({"found": F.col("yes_samples") - below("yes"), "cleared": below("no")})
    )
    merit = _exact("found") * _exact("no_samples") + _exact("cleared") * _exact("yes_samples")
    won = F.sum(_exact("yes") * _exact(2 * F.col("cleared") + F.col("no")))  # pairs, equal values half, times two
    figures = at.groupBy("disease_name", "yes_samples", "no_samples").agg(
        won.cast("double").alias("won"),
        F.max(F.struct(merit.alias("merit"), (-F.col("cutoff")).alias("low"), "cutoff", "found", "cleared")).alias("best"),
    )
    both = (F.col("yes_samples") > 0) & (F.col("no_samples") > 0)
    pairs = F.col("yes_samples").cast("double") * F.col("no_samples")
    return figures.select(
        "disease_name", "yes_samples", "no_samples",
        F.when(both, F.col("won") / 2 / pairs).alias("auc"),
        F.when(both, F.col("best.cutoff")).alias("best_cutoff"),
        F.when(both, F.col("best.found") / F.col("yes_samples")).alias("sensitivity"),
        F.when(both, F.col("best.cleared") / F.col("no_samples")).alias("specificity"),
    )


def detection_cutoff_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the detection value and the cut-off that separates the calls best, per disease."""
    return detection_cutoff_frame(merged_table(spark, data_dir))


_BELOW_SQL = "coalesce(sum({c}) OVER (PARTITION BY disease_name ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
DETECTION_CUTOFF_BY_DISEASE_SQL = MERGED_CTE_SQL + (
    ", c AS (SELECT disease_name, detection_value AS v, count(*) FILTER (WHERE cancer_detected = 'Yes') AS y,"
    " count(*) FILTER (WHERE cancer_detected = 'No') AS n FROM merged WHERE detection_value IS NOT NULL"
    " AND cancer_detected IN ('Yes', 'No') GROUP BY ALL), r AS (SELECT *, sum(y) OVER (PARTITION BY disease_name) AS ty,"
    f" sum(n) OVER (PARTITION BY disease_name) AS tn, {_BELOW_SQL.format(c='y')} AS ly, {_BELOW_SQL.format(c='n')} AS ln FROM c),"
    " b AS (SELECT *, row_number() OVER (PARTITION BY disease_name ORDER BY (ty - ly) * tn + ln * ty DESC, v) AS place,"
    " sum(y * (ln + n / 2.0)) OVER (PARTITION BY disease_name) AS won FROM r)"
    " SELECT disease_name, ty::BIGINT AS yes_samples, tn::BIGINT AS no_samples,"
    " CASE WHEN ty * tn > 0 THEN won / (ty * tn) END::DOUBLE AS auc, CASE WHEN ty * tn > 0 THEN v END AS best_cutoff,"
    " CASE WHEN ty * tn > 0 THEN (ty - ly) / ty END::DOUBLE AS sensitivity,"
    " CASE WHEN ty * tn > 0 THEN ln / tn END::DOUBLE AS specificity FROM b WHERE place = 1"
)
