"""Toxicity by a classifier chain of linear models over the words of whole texts.

Each category has one logistic model.  It sees which words occur, and the probabilities that
the chain's earlier models gave; for training, those come from models fitted without the
document's own fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from assayflow.llm.common import read_table
from assayflow.llm.textarrays import BLANK, LOWER_CODES, range_hash, text_blocks

BUCKETS = 1 << 18
TRAINING_ROWS = 10_000  # most labelled documents that a fit reads
FOLDS = 3
# Words end at blanks and ASCII punctuation.
SEPARATORS = BLANK.copy()
SEPARATORS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def word_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: the distinct word buckets of each, one after another, and their counts."""
    for block in text_blocks(column):
        starts, ends, first = block.words(SEPARATORS)
        owner = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(first))
        bucket = range_hash(block.running_hash(LOWER_CODES), starts, ends) % np.uint64(BUCKETS)
        keys = np.unique(owner * np.uint64(BUCKETS) + bucket)
        counts = np.bincount((keys // np.uint64(BUCKETS)).astype(np.int64), minlength=len(block))
        yield (keys % np.uint64(BUCKETS)).astype(np.int32), counts


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each row's run of values; an empty run gives 0."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=float)])[np.concatenate([[0], np.cumsum(counts)])])


@dataclass
class LinearModel:
    """Weights of word buckets, of the earlier categories' probabilities, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, buckets: np.ndarray, counts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        z = row_sums(self.words[buckets], counts) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(buckets: np.ndarray, counts: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> LinearModel:
    """Logistic regression on words whose rate differs clearly between the classes.

    A word takes part when its log odds ratio is over four standard errors from 0, and is
    scaled by that ratio; chance differences between thousands of rare words thus don't add up
    in long texts.
    """
    weight, rate = np.zeros(BUCKETS, np.float32), truth.mean() if len(truth) else 0.0
    prior = float(np.log((rate + 1e-6) / (1 - rate + 1e-6)))
    if not 0 < rate < 1:
        return LinearModel(weight, np.zeros(earlier.shape[1]), prior)
    hits = np.bincount(buckets, np.repeat(truth, counts), BUCKETS) + 0.5
    misses = np.bincount(buckets, np.repeat(1 - truth, counts), BUCKETS) + 0.5
    others, rest = truth.sum() - hits + 1, (1 - truth).sum() - misses + 1
    odds = np.log(hits * rest / (misses * others))
    chosen = np.flatnonzero(np.abs(odds) > 4 * np.sqrt(1 / hits + 1 / misses + 1 / others + 1 / rest))
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    at = place[buckets]
    row = np.repeat(np.arange(len(counts)), counts)[at >= 0]
    at = at[at >= 0]
    scale, n = odds[chosen], len(truth)
    w, squares = np.zeros(len(chosen) + earlier.shape[1] + 1), 1e-8
    w[-1] = prior
    for _ in range(150):
        z = np.bincount(row, (w[: len(chosen)] * scale)[at], n) + earlier @ w[len(chosen) : -1] + w[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - truth
        slope = np.concatenate([np.bincount(at, error[row], len(chosen)) * scale, error @ earlier, [error.sum()]]) / n
        slope[:-1] += 1e-4 * w[:-1]
        squares = squares + slope**2
        w -= 0.3 * slope / np.sqrt(squares)
    weight[chosen] = w[: len(chosen)] * scale
    return LinearModel(weight, w[len(chosen) : -1], float(w[-1]))


def best_cutoff(probability: np.ndarray, truth: np.ndarray) -> float:
    """The probability from which flagging gives the highest F1; above 1 where nothing is to be found."""
    order = np.argsort(-probability, kind="stable")
    found, p = np.cumsum(truth[order]), probability[order]
    if not len(p) or not found[-1]:
        return 2.0
    last = np.append(p[1:] < p[:-1], True)  # equal probabilities fall on one side
    score = np.where(last, 2 * found / (np.arange(1, len(p) + 1) + found[-1]), -1)
    best = int(np.argmax(score))
    return float((p[best] + p[min(best + 1, len(p) - 1)]) / 2)


@dataclass
class Chain:
    """Models in order, with the cut-off of each category."""

    categories: list[str]
    models: list[LinearModel]
    cutoffs: list[float]

    def probabilities(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(counts), 0))
        for model in self.models:
            out = np.column_stack([out, model.probability(buckets, counts, out)])
        return out


def word_folds(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A fold for each text, the same for texts with equal words."""
    return (row_sums(buckets, counts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % FOLDS


def fit_chain(buckets: np.ndarray, counts: np.ndarray, truth: np.ndarray, categories: list[str]) -> Chain:
    """Fit one model per column of ``truth``; later ones see out-of-fold probabilities of earlier ones.

    A text's words decide its fold, so no model sees a copy of a text that it is judged on.
    """
    fold = word_folds(buckets, counts)
    word_fold, earlier = np.repeat(fold, counts), np.zeros((len(counts), 0))
    models, cutoffs = [], []
    for target in truth.T:
        unseen = np.zeros(len(counts))
        for k in range(FOLDS):
            use, held = fold != k, fold == k
            model = fit_linear(buckets[word_fold != k], counts[use], earlier[use], target[use])
            unseen[held] = model.probability(buckets[word_fold == k], counts[held], earlier[held])
        models.append(fit_linear(buckets, counts, earlier, target))
        cutoffs.append(best_cutoff(unseen, target))
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, models, cutoffs)


def train_chain(documents: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> Chain:
    """Fit a chain on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds doc_id and one 0/1 column per category; incomplete rows take no part, and
    of several labels the highest counts.
    """
    truth = (
        labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(*(F.max(c).alias(f"_{c}") for c in categories))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [part for buckets, counts in word_sets(batch.column(1)) for part in np.split(buckets, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in sets], pa.binary()), *batch.columns[2:]], ["words", *categories])

    joined = documents.select("doc_id", "text").join(F.broadcast(truth), "doc_id").select("doc_id", "text", *(F.col(f"_{c}").cast("double").alias(c) for c in categories))
    sample = joined.mapInArrow(features, "words binary, " + ", ".join(f"{c} double" for c in categories)).toArrow().sort_by("words")
    sets = [np.frombuffer(x, np.int32) for x in sample["words"].to_pylist()]
    return fit_chain(
        np.concatenate([np.zeros(0, np.int32), *sets]), np.array([len(s) for s in sets], int),
        np.column_stack([sample[c].to_numpy() for c in categories]), categories,
    )


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """``documents`` with a probability ``p_<category>`` each, and ``toxic``: the last one's verdict.

    Reads whole texts; a null or empty text has no words and gets the models' base rates.  Repeated
    rows are scored alike, and existing columns of these names are replaced.
    """
    names = [f"p_{c}" for c in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [chain.probabilities(*sets) for sets in word_sets(batch.column("text"))]
            if parts:
                p = np.concatenate(parts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array(x) for x in p.T), pa.array(p[:, -1] >= chain.cutoffs[-1])],
                    [*batch.schema.names, *names, "toxic"])

    plain = documents.drop(*names, "toxic")
    schema = StructType(plain.schema.fields + [StructField(n, DoubleType()) for n in names] + [StructField("toxic", BooleanType())])
    return plain.mapInArrow(score, schema)


def chain_from_labels(documents: DataFrame, labels: DataFrame) -> Chain:
    """The chain low quality, then toxic, from a table of quality and toxic labels."""
    return train_chain(documents, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), ["low_quality", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and whether it counts as toxic."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, chain_from_labels(documents, read_table(spark, data_dir, "labels"))).drop("text")
