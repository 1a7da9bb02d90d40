"""Steps that several corpus jobs share: cutting lineage, and numbering rows within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_digest(text: Column) -> Column:
    """64-bit digest that tells rows with one id but other texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def number_within(df: DataFrame, group: str, by: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a long column ``name``.

    Every group is split over as many salts as there are shuffle partitions, so a group of
    any size is numbered by many tasks; only the salts' row counts are added up per group.
    ``df`` is read twice and should be settled.  Rows equal in ``by`` share a salt.
    """
    salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*by), F.lit(salts)).cast("int"))
    before = (
        salted.groupBy(group, "_salt").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(
            Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)))
        .select(F.col(group).alias("_group"), F.col("_salt").alias("_salt_"), F.coalesce("_before", F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*by))
    return (
        salted.withColumn("_within", within)
        .join(before, (F.col(group) == F.col("_group")) & (F.col("_salt") == F.col("_salt_")))
        .withColumn(name, (F.col("_before") + F.col("_within") - 1).cast("long"))
        .drop("_salt", "_within", "_group", "_salt_", "_before")
    )
