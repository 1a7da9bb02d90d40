"""Balanced shards: vector bin packing of groups of equal texts by bytes, words and rows.

Groups that hold more than a small share of the corpus are placed one by one; all others are
gathered by hash into a fixed number of bundles.  Groups and bundles, largest first, go to the
shard where the dot product of their load and the shard's residual capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import number_within, read_table, settled, text_digest

LOADS = ["size", "words", "rows"]


def place_by_dot_product(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``loads`` (units x measures); every shard has the same capacity.

    >>> place_by_dot_product(np.array([[4., 1.], [3., 1.], [1., 1.], [0., 1.]]), 2).tolist()
    [0, 1, 1, 0]
    """
    share = loads * shards / np.maximum(loads.sum(axis=0), 1)
    residual = np.ones((shards, loads.shape[1]))
    placed = np.zeros(len(loads), int)
    for unit in np.argsort(-share.max(axis=1), kind="stable"):
        shard = int(np.argmax(residual @ share[unit]))
        placed[unit] = shard
        residual[shard] -= share[unit]
    return placed


def balanced_shards(documents: DataFrame, shards: int = 8, bundles: int = 4096) -> DataFrame:
    """Assign every row of ``documents`` (doc_id, text) to a shard of near equal size.

    Equal texts stay in one shard, unless they make up more than a whole shard's load in bytes,
    words or rows: such a group is split by id into parts of about half that size.  A row's size
    is the UTF-8 bytes of its text plus one (null: one); words are blanks plus one.  Null ids,
    repeated rows and an empty table are ordinary input; other columns are ignored.

    Returns doc_id, size, text_crc32, law (``bytes``), shard, slot (gapless in the shard) and
    grown_shard (null: the law doesn't place by key).
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    blanks = F.octet_length(text) - F.octet_length(F.replace(F.replace(text, F.lit(" ")), F.lit("\n")))
    rows = settled(documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        (blanks + 1).cast("long").alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        text_digest(F.col("text")).alias("content"),
    ))
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    share = F.greatest(*(F.col(c) / F.lit(max(total[c] or 0, 1)) for c in LOADS))
    # At most 3 x bundles groups can hold 1 / bundles of a measure, whatever the corpus holds.
    large = (
        rows.groupBy("content").agg(*sums).where(share * bundles >= 1)
        .select("content", F.when(share * shards <= 1, 1).otherwise(F.ceil(share * shards * 2)).cast("int").alias("parts"))
    )
    large = spark.createDataFrame(large.collect(), large.schema)
    units = (
        rows.join(F.broadcast(large), "content", "left")
        .withColumn("unit", F.when(F.col("parts").isNull(), F.pmod("content", F.lit(bundles))).otherwise(F.col("content")))
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(-1)).cast("int"))
    )
    # One row per bundle and part of a large group: bounded by the two counts above.
    loads = sorted(units.groupBy("unit", "part").agg(*sums).collect())
    placed = place_by_dot_product(np.array([[r[c] for c in LOADS] for r in loads], float).reshape(-1, 3), shards)
    places = spark.createDataFrame(
        [(r["unit"], r["part"], int(shard)) for r, shard in zip(loads, placed, strict=True)],
        "unit long, part int, shard int",
    )
    sharded = units.join(F.broadcast(places), ["unit", "part"])
    return number_within(sharded, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return balanced_shards(read_table(spark, data_dir, "documents"))
