"""Phrases whose words occur together more often than apart, from exact counts of frequent phrases.

A first pass sends each task's word sequences, as short hashes, to one Misra-Gries summary per
range of the hashes.  A summary holds more entries than its mass divided by the threshold, so every
sequence that occurs often enough survives in it.  A second pass counts the survivors exactly, by
their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.llm.common import read_table, settled
from assayflow.llm.textarrays import LOWER_CODES, TextBlock, mix, range_hash, text_blocks

LONGEST = 4  # words
SUMMARY_MASS = 1 << 25  # sequences that one summary sees, about
SPARE = 2  # summaries hold this many times the entries that the guarantee asks for
TASK_HASHES = 1 << 21  # hashes that a task gathers before it sends them
FILTER_BITS = 28  # the survivors' filter has 2 to this power bits, whatever the corpus
BLOCK_BYTES = 1 << 20
NO_LANGUAGE = "und"

# Spaces and tabs end words; punctuation and line breaks end pieces as well.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[32, 9]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=4096)
def _seed(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


class Sequences:
    """The word sequences of a block: ``hashes[n - 1]`` belong to the n words from each of ``at[n - 1]`` on."""

    def __init__(self, block: TextBlock, languages: list[str]):
        self.starts, self.ends, self.first = block.words(WORD_ENDS)
        seeds = np.repeat(np.array([_seed(x) for x in languages], np.uint64), np.diff(self.first))
        words = range_hash(block.running_hash(LOWER_CODES), self.starts, self.ends)
        text = np.repeat(np.arange(len(block)), np.diff(self.first))
        piece = np.cumsum(PIECE_ENDS[block.data])[self.starts] + text if len(words) else text
        found, at = mix(words ^ seeds), np.arange(len(words))
        self.hashes, self.at = [found], [at]
        for n in range(1, LONGEST):
            more = at + n < len(words)
            more[more] = piece[at[more] + n] == piece[at[more]]
            at = at[more]
            found = mix(found[more] * np.uint64(0x9E3779B97F4A7C15) + words[at + n])
            self.hashes.append(found)
            self.at.append(at)


def phrases(block: TextBlock, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The words ``first`` to ``last`` (places in ``starts`` and ``ends``) in lower case, one space between them."""
    kept = ~WORD_ENDS[block.data]
    kept[ends[ends < len(kept)]] = True  # one blank after each word
    place = np.zeros(len(kept) + 1, np.int64)
    np.cumsum(kept, out=place[1:])
    text = block.data[kept]
    text = np.where(WORD_ENDS[text], np.uint8(32), LOWER[text])
    begin, length = place[starts[first]], place[ends[last]] - place[starts[first]]
    offsets = np.concatenate([[0], np.cumsum(length)])
    raw = text[np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(raw))


class Summary:
    """A Misra-Gries summary: at most ``capacity`` hashes with counts that are too low by at most ``lost``."""

    def __init__(self, capacity: int):
        self.capacity, self.lost, self.waiting = capacity, 0, 0
        self.parts = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Merge in another summary or exact counts; small ones are gathered first."""
        self.parts.append((hashes, counts))
        self.waiting += len(hashes)
        if self.waiting > max(TASK_HASHES // 4, len(self.parts[0][0])):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes and counts held, once all that was added is merged."""
        hashes, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        hashes, counts = hashes[new], np.add.reduceat(counts, new) if len(new) else counts
        if len(hashes) > self.capacity:
            off = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += off
            hashes, counts = hashes[counts > off], counts[counts > off] - off
        self.parts, self.waiting = [(hashes, counts)], 0
        return hashes, counts


def _with_language(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[TextBlock, list[str]]]:
    languages = batch.column(0).to_pylist()
    for block in text_blocks(batch.column(1), BLOCK_BYTES):
        yield block, languages[block.first_row : block.first_row + len(block)]


def frequent_filter(documents: DataFrame, least: int) -> np.ndarray:
    """Bits by leading hash bits; the bit of every sequence that occurs ``least`` times or more is set."""
    mass = LONGEST * (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    ranges = min(max(0, (mass // SUMMARY_MASS).bit_length()), FILTER_BITS - 3)  # as a power of two
    shift = np.uint64(32 - ranges)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["range", "mass", "once", "often", "times"]
        total, waiting = np.zeros(1 << ranges, np.int64), []

        def packed() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(waiting) >> shift, return_counts=True)
            waiting.clear()
            bounds = np.searchsorted(hashes, np.arange((1 << ranges) + 1, dtype=np.uint64) << np.uint64(32))
            rows = []
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                h, n = hashes[bounds[k] : bounds[k + 1]].astype("<u4"), times[bounds[k] : bounds[k + 1]]
                total[k] += n.sum()
                rows.append((k, None, h[n == 1].tobytes(), h[n > 1].tobytes(), n[n > 1].astype("<u4").tobytes()))
            kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for block, languages in _blocks(batch):
                waiting += Sequences(block, languages).hashes
                if sum(map(len, waiting)) > TASK_HASHES:
                    yield packed()
        if sum(map(len, waiting)):
            yield packed()
        held = np.flatnonzero(total)
        nothing = pa.nulls(len(held), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held]), nothing, nothing, nothing], names)

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by range, and of each range first those that tell its mass.
        now, total, summary = None, 0, None

        def bits() -> pa.RecordBatch:
            hashes, counts = summary.merge() if summary else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
            hashes = hashes[counts + summary.lost >= least] if summary else hashes
            flags = np.zeros(1 << (FILTER_BITS - ranges), bool)
            flags[hashes >> np.uint32(32 - FILTER_BITS + ranges)] = True
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(flags).tobytes()], pa.binary())], ["range", "bits"])

        for batch in batches:
            for k, add, once, often, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if k != now:
                    if now is not None:
                        yield bits()
                    now, total, summary = k, 0, None
                if add is not None:
                    total += add
                    continue
                summary = summary or Summary(SPARE * total // least + 1)
                once, often = np.frombuffer(once, "<u4"), np.frombuffer(often, "<u4")
                summary.add(np.concatenate([once, often]), np.concatenate([np.ones(len(once), np.int64), np.frombuffer(times, "<u4").astype(np.int64)]))
        if now is not None:
            yield bits()

    sent = _with_language(documents).mapInArrow(send, "range int, mass long, once binary, often binary, times binary")
    sorted_out = sent.repartition(1 << ranges, "range").sortWithinPartitions("range", F.col("mass").isNull())
    found = np.zeros((1 << ranges, 1 << (FILTER_BITS - ranges - 3)), np.uint8)
    slices = sorted_out.mapInArrow(survivors, "range int, bits binary").toArrow()
    for k, bits in zip(slices["range"].to_pylist(), slices["bits"], strict=True):
        found[k] = np.frombuffer(bits.as_buffer(), np.uint8)
    return found.reshape(-1)


def frequent_sequences(documents: DataFrame, least: int) -> DataFrame:
    """lang, words, phrase and its exact count f, for all that occur ``least`` times or more.

    ``words`` is the phrase's length; the row with 0 words holds the number of all words of the language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent_filter(documents, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, names = shared.value, ["lang", "words", "phrase", "f"]
        for batch in batches:
            for block, languages in _blocks(batch):
                found, lang = Sequences(block, languages), pa.array(languages)
                yield pa.RecordBatch.from_arrays([
                    lang, pa.array(np.zeros(len(lang), np.int32)), pa.array([""] * len(lang), pa.large_string()), pa.array(np.diff(found.first))], names)
                for n, (hashes, at) in enumerate(zip(found.hashes, found.at, strict=True), 1):
                    index = hashes >> np.uint64(64 - FILTER_BITS)
                    held = np.flatnonzero(bits[index >> np.uint64(3)] >> (7 - (index & np.uint64(7))).astype(np.uint8) & 1)
                    _, sample, times = np.unique(hashes[held], return_index=True, return_counts=True)
                    first = at[held[sample]]
                    owner = np.searchsorted(found.first, first, side="right") - 1
                    yield pa.RecordBatch.from_arrays([
                        lang.take(pa.array(owner)), pa.array(np.full(len(first), n, np.int32)),
                        phrases(block, found.starts, found.ends, first, first + n - 1), pa.array(times)], names)

    counted = _with_language(documents).mapInArrow(count, "lang string, words int, phrase string, f long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("words") == 0))


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_collocations(documents: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language (lang, text), by how firmly they hold together.

    A phrase counts from ``least`` occurrences on.  Cut in two, its parts occur l and r times; its
    score is 2,000,000 a / (l + r) at the cut where that is lowest.  A phrase that stands inside a longer one
    in four of five cases is left out.  Returns lang, rank, phrase, its count a, l, r, all words n of the
    language, and score.  A null text is empty, a null language is ``und``; repeated rows count each.
    """
    counts = settled(frequent_sequences(documents, least))
    split = F.split("phrase", " ")
    several = counts.where(F.col("words") >= 2).withColumnRenamed("f", "a")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _joined(split, start, size))))
    inside = several.where(F.col("words") >= 3).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    swallowed = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = several.join(swallowed, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a").drop("longer")

    cuts = F.flatten(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(True).alias("left"), _joined(split, F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit(False).alias("left"), _joined(split, k + 1, F.col("words") - k).alias("part")))))
    parts = own.select("lang", "phrase", "a", F.inline(cuts)).join(
        counts.where(F.col("words").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias("part"), "f"), ["lang", "part"])
    both = parts.groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
    score = F.expr("2000000BD * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counts.where(F.col("words") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language of the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
