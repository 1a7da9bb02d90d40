"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has CHUNKS x CHUNK_SIZE components of 16 bits.  Two signatures that differ in at
most 2 x CHUNKS - 1 components differ, by the pigeonhole principle, in at most one component of
some chunk; so each chunk is posted once per component left out, and all such pairs meet under
a common key.  Pairs at the similarity limit differ in more components with probability about
0.001, and even then miss every key only with probability 0.00001.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import read_table, settled
from assayflow.llm.graph import components
from assayflow.llm.textarrays import LOWER_CODES, mix, range_hash, text_blocks

CHUNKS, CHUNK_SIZE = 8, 6
BLOCK = 256  # documents compared with as many others in one task
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, CHUNKS * CHUNK_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Per block of texts, the sorted distinct shingle hashes of each text."""
    for block in text_blocks(column):
        starts, ends, first = block.words()
        words = range_hash(block.running_hash(LOWER_CODES), starts, ends)
        chains = [mix(words)]
        for k in range(1, width):
            chains.append(mix(chains[-1][:-1] * np.uint64(3) + words[k:]) if len(words) > k else words[:0])
        sizes = np.diff(first)
        yield [
            np.unique(chains[-1][a : a + n - width + 1]) if n >= width else chains[n - 1][a : a + 1] if n else words[:0]
            for a, n in zip(first.tolist(), sizes.tolist(), strict=False)
        ]


def posting_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Keys (sets x CHUNKS * CHUNK_SIZE) under which the signatures are posted; sets aren't empty."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    values = np.concatenate(sets)
    signature = np.stack([np.minimum.reduceat(values * f, starts) for f in _FACTORS], axis=1) >> np.uint64(16) & np.uint64(0xFFFF)
    place = np.arange(CHUNKS * CHUNK_SIZE, dtype=np.uint64)
    parts = mix(mix(signature + np.uint64(1)) + place).reshape(len(sets), CHUNKS, CHUNK_SIZE)
    # A chunk's key without one component: the sum of the others, which no order can change.
    return mix(parts.sum(axis=2, keepdims=True) - parts + place.reshape(CHUNKS, CHUNK_SIZE)).reshape(len(sets), -1)


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, content (digest of the set) and keys (null for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in shingle_sets(batch.column(1), width):
                full = [s for s in sets if len(s)]
                keys = iter(posting_keys(full).view(np.int64) if full else ())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "content", "keys"])
                row += len(sets)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, content binary, keys array<long>")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    if len(left) * len(right) <= 16:
        return np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in right] for x in left])
    values, code = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    sets = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    counts = np.zeros((len(left), len(right)), np.float32)
    slab = 4096  # columns at once, so that long texts don't need more memory
    order = np.argsort(code, kind="stable")
    sets, code = sets[order], code[order]
    for start in range(0, len(values), slab):
        at = slice(*np.searchsorted(code, (start, start + slab)))
        held = np.zeros((len(left) + len(right), slab), np.float32)
        held[sets[at], code[at] - start] = 1
        counts += held[: len(left)] @ held[len(left) :].T
    return counts.astype(np.int64)


def spanning_links(ids: list[int], pairs: np.ndarray) -> list[tuple[int, int]]:
    """A subset of the linked positions that joins up the same documents, as ids."""
    root = list(range(len(ids)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for x, y in pairs.tolist():
        a, b = top(x), top(y)
        if a != b:
            root[a] = b
            out.append((ids[x], ids[y]))
    return out


def _confirmed(families: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join up what full shingle sets link within each family (node, component).

    A family is dealt into blocks of about BLOCK documents, and each pair of blocks is compared
    in one task, which returns fewer links than it has documents.
    """
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (
        families.join(sizes, "component").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "node")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = (s for part in shingle_sets(batch.column(5), width) for s in part)
            yield from zip(*(c.to_pylist() for c in batch.columns[:5]), sets, strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, x, y), group in groupby(rows(batches), key=lambda r: r[:3]):
            group = list(group)
            left = [r for r in group if r[3] == x]
            right = [r for r in group if r[3] == y]
            if not left or not right:
                continue
            both = shared_counts([r[5] for r in left], [r[5] for r in right])
            total = np.add.outer([len(r[5]) for r in left], [len(r[5]) for r in right])
            linked = np.argwhere(100 * both >= percent * (total - both))
            links = spanning_links([r[4] for r in left + right], linked + [0, 0 if x == y else len(left)])
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    keys = ["component", "x", "y"]
    return (
        texts.join(members, texts["doc_id"] == members["node"]).select(*keys, "own", "node", "text")
        .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")
    )


def link_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) linked by word shingles of Jaccard similarity percent / 100.

    Words are runs of non-blank characters, A-Z in lower case; a text with fewer than ``width``
    words is one shingle, and a null or blank one has none and links with nothing.  Returns
    doc_id, n_shingles, component_id (the smallest id reachable) and kept (doc_id is that id)
    for every row.  Texts with equal sets are compared once, by their smallest id.  Rows that
    repeat an id with another text count as linked, since ids can't tell them apart; rows
    without an id link with nothing and stay.  Other columns are ignored.
    """
    signed = settled(_signatures(documents, width))
    classes = (
        signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("content").agg(F.min("doc_id").alias("first_id"))
    )
    posted = settled(
        signed.join(classes, "content").where(F.col("doc_id") == F.col("first_id"))
        .select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    )
    shared = posted.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    # Documents that meet under keys, directly or through others, form a family.
    met = components(posted.join(shared, "key").where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")))
    families = settled(met.union(met.select(F.col("component").alias("node"), "component").distinct()))
    reached = components(_confirmed(families, documents.select("doc_id", "text"), width, percent))
    by_class = (
        classes.join(reached, F.col("first_id") == F.col("node"), "left")
        .select("content", F.coalesce("component", "first_id").alias("component_id"))
    )
    reachable = F.when((F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signed.drop("keys").join(by_class, "content", "left").select("doc_id", "n_shingles", reachable.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)
