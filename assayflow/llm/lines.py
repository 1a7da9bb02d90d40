"""Removal of lines that recur across documents, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import read_table, text_digest

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without the elements at the ascending positions ``dropped``, in linear time."""
    bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    between = F.transform(
        F.sequence(F.lit(1), F.size(bounds) - 1),
        lambda i: F.slice(lines, F.get(bounds, i - 1) + 2, F.get(bounds, i) - F.get(bounds, i - 1) - 1),
    )
    return F.flatten(between)


def drop_common_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents, but for the largest id.

    Adds n_lines and n_dropped to the rows of ``documents`` (doc_id, text, any others) and
    replaces text by the lines left, joined by line feeds.  Keys below ``min_chars`` characters
    stay.  A null text is one empty line.  Rows with one doc_id count as one document; rows
    without an id together count as one, and keep a line only where no row with an id has it.
    Existing columns named like the added ones are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    docs = documents.withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
    keyed = documents.select("doc_id", text_digest(F.col("text")).alias("_digest"),
                             F.posexplode(F.split("text", "\n", -1)).alias("_at", "_line"))
    keyed = keyed.withColumn("_key", line_key(F.col("_line"))).where(F.char_length("_key") >= min_chars).select(
        "doc_id", "_digest", "_at", F.xxhash64("_key").alias("_key"))
    common = (
        keyed.groupBy("_key", "doc_id").agg(F.lit(1).alias("_one"))
        .groupBy("_key").agg(F.count("_one").alias("_documents"), F.max("doc_id").alias("_keeper"))
        .where(F.col("_documents") >= min_documents).select("_key", "_keeper")
    )
    dropped = (
        keyed.join(common, "_key").where(F.col("_keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("_keeper")))
        .groupBy(F.col("doc_id").alias("_id"), "_digest").agg(F.array_sort(F.collect_set("_at")).alias("_dropped"))
    )
    joined = docs.join(
        dropped,
        docs["doc_id"].eqNullSafe(dropped["_id"]) & (text_digest(docs["text"]) == dropped["_digest"]),
        "left",
    )
    kept = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(without_positions(F.col("_lines"), F.col("_dropped")), "\n"))
    return joined.select(
        *(kept.alias("text") if c == "text" else docs[c] for c in documents.columns),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as common, and the digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
