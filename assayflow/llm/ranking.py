"""Ranked search of whole texts for the terms of many query texts, by masks of matched terms.

Documents that match the same terms of an item share a mask, and a mask's terms bound the score of
all of them.  Each task goes through the distinct masks from the highest bound down and stops
when no further mask can reach the ten best found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from assayflow.llm.common import read_table, settled
from assayflow.llm.textarrays import LOWER_CODES, range_hash, text_blocks

BEST = 10
ROWS_AT_ONCE = 4_096  # documents whose masks are grouped together
QUERY_BYTES = 8 << 20  # query text that is searched for in one pass over the documents
LENGTH_SHARE = 90  # percent of the weight that a document's length has

# Terms are runs of ASCII letters, digits and any other characters beyond ASCII.
SEPARATORS = np.arange(256) < 128
SEPARATORS[[ord(c) for c in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = False


def term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: the hash of every term in lower case, and how many terms each text has."""
    for block in text_blocks(column):
        starts, ends, first = block.words(SEPARATORS)
        yield range_hash(block.running_hash(LOWER_CODES), starts, ends), np.diff(first)


def matched_terms(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per document with terms: doc_id, n terms, and places in ``wanted`` (sorted hashes) with frequencies."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, n in term_hashes(batch.column(1)):
                at = np.searchsorted(wanted, hashes)
                hit = at < len(wanted)
                hit[hit] = wanted[at[hit]] == hashes[hit]
                owner = np.repeat(np.arange(len(n)), n)[hit]
                keys, times = np.unique(owner * len(wanted) + at[hit], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(n) + 1) * len(wanted)).astype(np.int32)
                places = (keys % max(len(wanted), 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(n)), pa.array(n),
                    pa.ListArray.from_arrays(ends, places), pa.ListArray.from_arrays(ends, times.astype(np.int32)),
                ], ["doc_id", "n", "terms", "times"]).filter(pa.array(n > 0))
                row += len(n)

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(match, "doc_id long, n long, terms array<int>, times array<int>")


class BestFound:
    """The highest-scoring documents of one item so far; equal scores go to smaller ids."""

    def __init__(self) -> None:
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == BEST else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))
        order = order[scores[order] > 0][:BEST]
        self.scores, self.ids = scores[order], ids[order]


def search_masks(found: BestFound, parts: np.ndarray, weights: np.ndarray, ids: np.ndarray) -> int:
    """Add the best of a block of documents to ``found``; returns how many were scored.

    ``parts`` holds one row per document and one column per term of the item: what the term adds
    per unit of its weight, 0 where the document lacks it.
    """
    if not parts.size:
        return 0
    bits = np.packbits(parts > 0, axis=1)
    words = np.zeros((len(bits), -(-bits.shape[1] // 8) * 8), np.uint8)
    words[:, : bits.shape[1]] = bits
    key = words.view(np.uint64)
    key = key[:, 0] if key.shape[1] == 1 else words.view(f"V{words.shape[1]}")[:, 0]
    _, sample, mask = np.unique(key, return_index=True, return_inverse=True)
    bound = (parts[sample] > 0) @ (parts.max(axis=0) * weights)
    order = np.argsort(-bound, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    by_mask = np.argsort(rank[mask], kind="stable")
    ends = np.cumsum(np.bincount(mask, minlength=len(bound))[order])
    done, at, step = 0, 0, 16
    while at < len(order) and bound[order[at]] >= found.least():
        at = min(at + step, len(order))
        rows = by_mask[done : ends[at - 1]]
        found.add(parts[rows] @ weights, ids[rows])
        done, step = ends[at - 1], 2 * step
    return int(done)


def _search(matched: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], documents: int, terms: int) -> DataFrame:
    """The best documents of every task for each item (term places, weights): item, doc_id, score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestFound() for _ in items]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                ids = batch.column(0).to_numpy()
                length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // terms for n in batch.column(1).to_pylist()], np.int64)
                places, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
                part = 1_000_000_000 * times // (1000 * times + 8 * length[row])
                order = np.argsort(places, kind="stable")
                places, row, part = places[order], row[order], part[order]
                for found, (wanted, weights) in zip(best, items, strict=True):
                    first, last = np.searchsorted(places, wanted), np.searchsorted(places, wanted, side="right")
                    parts = np.zeros((len(ids), len(wanted)), np.int64)
                    for column, (a, b) in enumerate(zip(first.tolist(), last.tolist(), strict=True)):
                        parts[row[a:b], column] = part[a:b]
                    search_masks(found, parts, weights, ids)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(items)), [len(f.ids) for f in best])),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(f.ids for f in best)])),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(f.scores for f in best)])),
        ], ["item", "doc_id", "score"])

    return matched.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The BEST documents (doc_id, text) for the terms of each item (item_id, text).

    Returns item_id, rank from 1, doc_id and score.  A term counts once for an item, whatever its
    case; texts that share an item_id are searched for as one.  A document's score rises with the
    rarity of the terms and their share of it.  Repeated documents are ranked each; documents and
    items without an id take no part, and those without terms (null or empty text) match nothing.
    """
    spark = documents.sparkSession
    items = items.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    kind = StructType([StructField("item", LongType()), StructField("item_id", items.schema["item_id"].dataType)])
    ranked = None
    for number in range(passes):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow().combine_chunks()
        terms: dict[object, set[int]] = {}
        for item_id, text in zip(asked["item_id"].to_pylist(), asked["text"].to_pylist(), strict=True):
            hashes = (h for h, _ in term_hashes(pa.array([text], pa.string())))
            terms.setdefault(item_id, set()).update(np.concatenate([np.zeros(0, np.uint64), *hashes]).tolist())
        wanted = np.array(sorted(set().union(*terms.values())), np.uint64)
        matched = settled(matched_terms(documents, wanted))
        texts, length = matched.agg(F.count(F.lit(1)), F.sum("n")).first()
        holders = np.zeros(len(wanted), np.int64)
        for r in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        places = [np.searchsorted(wanted, np.array(sorted(t), np.uint64)) for t in terms.values()]
        places = [p[holders[p] > 0] for p in places]
        names = spark.createDataFrame(list(enumerate(terms)), kind)
        found = _search(matched, [(p, weights[p]) for p in places], texts, length or 1).join(F.broadcast(names), "item")
        ranked = found if ranked is None else ranked.union(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def ranked_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark passage best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
