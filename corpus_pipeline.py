"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (session, documents, data folder).  All but the last return the
columns of ``documents``; ``run`` writes every stage's rows as Parquet and reads them again, so
that a lost executor never sets the pipeline back by more than a stage.

Null and empty texts pass all filters and are packed as their end token.  Documents may repeat or
lack an id; of repeated rows one is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import read_table, settled
from assayflow.llm.lines import drop_common_lines
from assayflow.llm.minhash import link_near_duplicates
from assayflow.llm.packing import pack_documents
from assayflow.llm.suffixes import cut_repeated_bytes
from assayflow.llm.toxicity import chain_from_labels, score_toxicity
from assayflow.session import fresh_work_dir

REPEATED_BYTES = 200  # about forty words
BATCH_ROWS = 1000  # documents that Python workers get at once


def _in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, whose session from now on hands at most BATCH_ROWS rows to Python at once.

    Spark's usual ten thousand whole texts, held by both sides, would take hundreds of megabytes per task.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = documents.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= BATCH_ROWS:
        conf.set(setting, str(BATCH_ROWS))
    return documents


def _shortened(documents: DataFrame, changed: DataFrame, removed: str) -> DataFrame:
    """The columns of ``documents`` after a cut: n_chars follows the text, emptied documents go."""
    emptied = (F.col(removed) > 0) & (F.trim("text") == "")
    n_chars = F.when(F.col(removed) > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")
    return changed.where(~emptied).withColumn("n_chars", n_chars).select(documents.columns)


def without_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic."""
    chain = chain_from_labels(_in_small_batches(documents), read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, chain).where(~F.col("toxic")).select(documents.columns)


def without_common_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur in three or more documents, but for one of them."""
    return _shortened(documents, drop_common_lines(documents), "n_dropped")


def _told_apart(documents: DataFrame) -> DataFrame:
    """One of each row that repeats an id and text, with an id ``_id`` for rows that have none as well.

    These ids are made from the text and lie above 2 to the power 62, so rows with an id of their own go first.
    """
    key, above = ["_id", "_text_digest"], 1 << 62
    named = documents.withColumns({
        "_id": F.coalesce("doc_id", F.xxhash64("text").bitwiseAND(F.lit(above - 1)).bitwiseOR(F.lit(above))),
        "_text_digest": F.md5(F.coalesce("text", F.lit("")))})
    repeated = settled(named.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    if repeated.isEmpty():
        return named
    return named.join(repeated, key, "left_anti").unionByName(named.join(repeated, key, "left_semi").dropDuplicates(key))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 80% alike).

    Repeated rows and documents without an id are such duplicates like any others.
    """
    rows = _told_apart(_in_small_batches(documents))
    others = link_near_duplicates(rows.select(F.col("_id").alias("doc_id"), "text")).where(~F.col("kept")).select(F.col("doc_id").alias("_id"))
    return rows.join(others, "_id", "left_anti").select(documents.columns)


def without_repeated_strings(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of REPEATED_BYTES bytes or more that occur more than once."""
    return _shortened(documents, cut_repeated_bytes(_in_small_batches(documents), REPEATED_BYTES), "n_removed")


def packed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences, token ids included."""
    return pack_documents(_in_small_batches(documents), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_common_lines),
    ("near dedup", without_near_duplicates),
    ("string dedup", without_repeated_strings),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table; returns the packed pieces: their token ids and places."""
    folder = fresh_work_dir(spark, "corpus")
    documents = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
