"""Nearest vectors by a permutation index.

A vector is represented by the ordered list of its nearest pivots.  Each block of vectors
posts these lists in inverted files, one per pivot; a query reads the files of its own nearest
pivots, ranks the block's vectors by the footrule distance between the lists, and only the
best ranked are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.llm.common import read_table

PIVOTS = 256
LIST_LENGTH = 64
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
CANDIDATES = 1200


def pivot_lists(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    near = np.argpartition(distance, length - 1, axis=1)[:, :length] if length < len(pivots) else np.tile(np.arange(length), (len(vectors), 1))
    order = np.argsort(np.take_along_axis(distance, near, 1), axis=1, kind="stable")
    return np.take_along_axis(near, order, 1)


class InvertedFiles:
    """Of one block: for each pivot, the vectors that list it and at which place."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, length: int):
        lists = pivot_lists(vectors, pivots, length)
        order = np.argsort(lists, axis=None, kind="stable")
        self.vector, self.place = order // length, order % length
        self.start = np.searchsorted(lists.ravel()[order], np.arange(len(pivots) + 1))
        self.rows, self.length = len(vectors), length

    def nearest(self, wanted: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors whose lists have the smallest footrule distance to ``wanted``.

        A pivot missing from a list stands at place ``length``, so each shared pivot lowers the
        distance of disjoint lists by the same rule, and only shared ones need to be read.
        """
        saved = np.zeros(self.rows)
        for place, pivot in enumerate(wanted):
            at = slice(self.start[pivot], self.start[pivot + 1])
            # A vector stands at most once in a pivot's file.
            saved[self.vector[at]] += 2 * self.length - place - self.place[at] - np.abs(place - self.place[at])
        return np.argpartition(-saved, count - 1)[:count] if count < self.rows else np.arange(self.rows)


def search_block(queries: pd.DataFrame, block: pd.DataFrame, pivots: np.ndarray, neighbours: int) -> pd.DataFrame:
    """The nearest rows of one block for each query, by exact distance among the candidates."""
    block = block.sort_values("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = np.stack(block["vector"].to_numpy()).astype(float)
    # Equal vectors take one candidate's place together: the smallest ids stand for them.
    _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    members = np.argsort(group.ravel(), kind="stable")
    begin = np.searchsorted(group.ravel()[members], np.arange(len(first) + 1))
    distinct = vectors[first]
    length = min(LIST_LENGTH, len(pivots))
    files = InvertedFiles(distinct, pivots, length)
    asked = np.stack(queries["vector"].to_numpy()).astype(float)
    out = []
    for query_id, vector, wanted in zip(queries["vec_id"], asked, pivot_lists(asked, pivots, length), strict=True):
        near = files.nearest(wanted, CANDIDATES)
        distance = np.sqrt(((distinct[near] - vector) ** 2).sum(axis=1))
        if len(near) > neighbours + 1:
            cut = np.partition(distance, neighbours)[neighbours]
            near, distance = near[distance <= cut], distance[distance <= cut]
        found = [(d, ids[m]) for d, g in zip(distance, near, strict=True) for m in members[begin[g] : min(begin[g + 1], begin[g] + neighbours + 1)]]
        out += [(query_id, i, d) for d, i in sorted(found) if i != query_id][:neighbours]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """For each query row its nearest rows of ``vectors`` but itself (both: vec_id, vector).

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller id.  Pivots come from a sample of PIVOTS vectors, every
    vector is indexed.  Null or zero vectors, those with a null, NaN or infinite component or of
    another length than most pivots, and rows without an id take no part; rows that repeat an
    id count once.  Chunks of queries meet blocks of vectors, each pair of bounded size in one
    task, and a block returns at most ``neighbours`` rows per query.
    """
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = F.col("vec_id").isNotNull() & ~bad & F.exists(v, lambda x: x != 0)
    clean = lambda df: df.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    drawn = vectors.where(usable).select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    sizes = [len(r.vector) for r in drawn]
    size = max(set(sizes), key=lambda s: (sizes.count(s), s), default=0)
    chosen = [r.vector for r in drawn if len(r.vector) == size]
    pivots = np.array(chosen, float).reshape(len(chosen), size)

    fits = F.size("vector") == size
    blocks = math.ceil(vectors.count() / BLOCK_ROWS) or 1
    chunks = math.ceil(queries.count() / QUERY_ROWS) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = clean(queries).where(fits).withColumn("chunk", part(chunks)).withColumn("block", each(blocks))
    held = clean(vectors).where(fits).withColumn("block", part(blocks)).withColumn("chunk", each(chunks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(left, right, pivots, neighbours)

    found = asked.groupBy("chunk", "block").cogroup(held.groupBy("chunk", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every row whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
