"""The result-delivery feed as a Structured Streaming source, and an idempotent batch sink.

The feed arrives as Parquet files in a folder.  A stream reads them with the declared
schema; checkpointed offsets and state make a restarted query resume where it stopped.

Sinks that upsert (the current result per sample, counts per window) receive each
micro-batch through ``foreachBatch`` and write it under ``batch_id=<n>`` of their table
folder, replacing that folder if the batch is replayed after a failure.  Readers resolve
the current row per key as the one from the latest batch (merge on read), so writing a
batch costs only its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from assayflow.sources.paths import child_names, is_file

FEED_SCHEMA = StructType([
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
])

BATCH_COLUMN = "batch_id"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     schema: StructType = FEED_SCHEMA) -> DataFrame:
    """Stream the files at ``path`` (a folder of Parquet files, or one file), the feed's by default."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def distinct_feed(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies (same delivery_id) across micro-batches.

    Every delivery_id seen stays in the state store, so a message counts once and none is
    lost, however late it arrives.
    """
    return stream.dropDuplicates(["delivery_id"])


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``root/batch_id=<n>`` (replaced on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def _batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType(), True)])
    if not any(n.startswith(f"{BATCH_COLUMN}=") for n in child_names(spark, root)):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current rows of an upsert table: per key, the row written by the latest batch."""
    rows = _batches(spark, root, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN))
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(
        *[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in schema.fieldNames()]
    )


def read_appended(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of an append-only batch table, without the batch column."""
    return _batches(spark, root, schema).drop(BATCH_COLUMN)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
