"""Text quality by a vote of the nearest labelled texts in a latent space.

A text's terms are its pairs of neighbouring bytes; the bytes of a word that repeats the word
before it count as one term of their own.  Latent directions are the leading singular vectors of
the labelled texts' weighted terms.  Every document is compared with every labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from assayflow.llm.common import read_table
from assayflow.llm.textarrays import BYTE_CODES, TextBlock, range_hash, text_blocks

LABELLED_ROWS = 5_000  # most labelled texts that are read, and that vote
TERMS = 4_096  # most frequent terms among them that count
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 8  # a neighbour's vote weighs its cosine to this power
CUTOFF = 0.3
REPEATED = 0  # the term of repeated words; as a pair of bytes it would be two NULs
ROWS_AT_ONCE = 128


def term_codes(block: TextBlock) -> np.ndarray:
    """The term that starts at each byte of a block; texts are parted by the caller."""
    codes = block.data.astype(np.int64) << 8
    codes[:-1] |= block.data[1:]
    starts, ends, first = block.words()
    if len(starts) > 1:
        word = range_hash(block.running_hash(BYTE_CODES), starts, ends)
        again = np.append(False, word[1:] == word[:-1])
        again[first[:-1][first[:-1] < len(starts)]] = False  # a text's first word repeats nothing
        inside = np.zeros(len(codes) + 1, np.int8)
        inside[starts[again]] = 1
        inside[ends[again]] -= 1
        codes[np.cumsum(inside[:-1]) > 0] = REPEATED
    return codes


def term_counts(column: pa.Array, place: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Rows of term counts of a few texts at a time; ``place`` maps a term to its column below ``width``."""
    for block in text_blocks(column):
        codes, lengths = place[term_codes(block)], np.diff(block.offsets)
        codes[block.offsets[1:][lengths > 0] - 1] = width  # the last byte starts no pair
        for at in range(0, len(block), ROWS_AT_ONCE):
            of = lengths[at : at + ROWS_AT_ONCE]
            part = codes[block.offsets[at] : block.offsets[at] + of.sum()]
            keys = np.repeat(np.arange(len(of)) * (width + 1), of) + part
            yield np.bincount(keys, minlength=len(of) * (width + 1)).reshape(len(of), width + 1)[:, :width]


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; a row of zeros stays."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class Voters:
    """Labelled texts as unit vectors, and the way there: term columns, weights and directions."""

    place: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows((np.sqrt(counts) * self.weights).astype(np.float32) @ self.directions)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Mean label of the nearest voters, weighted by similarity; without any likeness, of all voters."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosine = vectors @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(cosine, nearest, axis=1).clip(0, 1).astype(float) ** SHARPNESS
        total = weight.sum(axis=1)
        score = np.where(total > 1e-9, (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), self.labels.mean())
        return np.round(score.clip(0, 1), 6)


def fit_voters(counts: np.ndarray, place: np.ndarray, labels: np.ndarray) -> Voters:
    """Directions and vectors from the labelled texts' term counts (one row each)."""
    weights = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)) + 1
    x = unit_rows((np.sqrt(counts) * weights).astype(np.float32))
    # A few rounds of subspace iteration give the leading right singular vectors.
    basis = np.random.default_rng(7).standard_normal((x.shape[1], DIMENSIONS)).astype(np.float32)
    for _ in range(5):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    voters = Voters(place, weights, basis, np.zeros((0, basis.shape[1]), np.float32), labels)
    voters.vectors = voters.embed(counts)
    return voters


def train_voters(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Voters:
    """Voters from at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds doc_id and quality (0 or 1); incomplete rows take no part, and several labels
    of one document count as their mean.
    """
    truth = (
        labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.avg("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    every = np.arange(1 << 16)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.flatnonzero(row).astype("<u2"), row[row > 0].astype("<u4")) for part in term_counts(batch.column(0), every, len(every)) for row in part]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t.tobytes() for t, _ in found], pa.binary()), pa.array([n.tobytes() for _, n in found], pa.binary()), batch.column(1)],
                ["terms", "counts", "quality"])

    joined = documents.select("doc_id", "text").join(F.broadcast(truth), "doc_id").select("text", F.col("_quality").alias("quality"))
    sample = joined.mapInArrow(sparse, "terms binary, counts binary, quality double").toArrow().sort_by([("terms", "ascending"), ("counts", "ascending"), ("quality", "ascending")])
    terms = [np.frombuffer(t, "<u2") for t in sample["terms"].to_pylist()]
    holders = np.bincount(np.concatenate([np.zeros(0, np.uint16), *terms]), minlength=len(every))
    chosen = np.argsort(-holders, kind="stable")[:TERMS]
    place = np.full(len(every), len(chosen))
    place[chosen] = np.arange(len(chosen))
    counts = np.zeros((len(terms), len(chosen) + 1), np.float32)
    for row, t, n in zip(counts, terms, sample["counts"].to_pylist(), strict=True):
        row[place[t]] = np.frombuffer(n, "<u4")
    return fit_voters(counts[:, :-1], place, sample["quality"].to_numpy())


def score_quality(documents: DataFrame, voters: Voters, name: str = "score") -> DataFrame:
    """``documents`` with the voters' verdict on each whole text, from 0 (junk) to 1, in column ``name``.

    A null, empty or one-byte text has no terms and gets the voters' mean label; equal texts get
    equal scores.  An existing column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = [own.vote(own.embed(part)) for part in term_counts(batch.column("text"), own.place, len(own.weights))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*batch.schema.names, name])

    plain = documents.drop(name)
    return plain.mapInArrow(score, StructType([*plain.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and verdict, learnt without the held-out fifth."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    voters = train_voters(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(documents, voters).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
