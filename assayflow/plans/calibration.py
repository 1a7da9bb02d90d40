"""How likely cancer is at a detection value, learnt from the samples with a valid call."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.plans.merge import merged_table
from assayflow.session import checkpoint_root


def call_probability_frame(merged: DataFrame) -> DataFrame:
    """Probability of a ``Yes`` for samples with a detection value but neither ``Yes`` nor ``No`` as call.

    The model is the non-decreasing function of the value closest to the calls (least squares), linear
    between the values it was learnt from and constant beyond them; NULL without any valid call.
    Calls are summed up per value before the fit.
    """
    checkpoint_root(merged.sparkSession)
    rows = merged.where(F.col("detection_value").isNotNull()).select("sample_id", "cancer_detected", "detection_value").checkpoint()
    called = F.coalesce(F.col("cancer_detected").isin("Yes", "No"), F.lit(False))
    known = rows.where(called).groupBy("detection_value").agg(
        F.avg((F.col("cancer_detected") == "Yes").cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("samples")).checkpoint()
    asked = rows.where(~called)
    if known.isEmpty():
        return asked.withColumn("probability", F.lit(None).cast("double"))
    fit = IsotonicRegression(featuresCol="detection_value", labelCol="share", weightCol="samples", predictionCol="probability")
    return fit.fit(known).transform(asked)


def uncalled_sample_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely cancer is in each merged sample without a valid call, to decide which to review first."""
    return call_probability_frame(merged_table(spark, data_dir))
