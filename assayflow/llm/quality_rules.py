"""Quality rules whose cut-offs bound the share of good documents they reject.

Each rule has a measure of its own, and all rules of a stratum (the language) share one cut-off.
Good documents among the labels are the holdout: a cut-off is certified when the exact binomial
test rejects "the rules wrongly reject more than the allowed share".  Cut-offs are tested from the
mildest on until the first that fails, which needs no correction; strata share the error
probability equally.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import read_table, settled
from assayflow.llm.textarrays import BYTE_CODES, TextBlock, mix, range_hash, text_blocks

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
STEPS = 100  # cut-offs lie at hundredths of a measure's range
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

# Each rule's measure, between 0 (ordinary) and 1; a document is rejected from the cut-off up.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words / 50",
}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    equal = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= equal
    out[order[:-1]] |= equal
    return out


def text_measures(block: TextBlock) -> dict[str, np.ndarray]:
    """The measures of every text of a block, over whole texts."""
    running = block.running_hash(BYTE_CODES)
    starts, ends, first = block.words()
    words = range_hash(running, starts, ends)
    owner = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(first))
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        window = words[:-2] * np.uint64(3) ^ mix(words[1:-1] * np.uint64(5) ^ mix(words[2:] + owner[2:]))
        whole = owner[:-2] == owner[2:]  # a window over two texts belongs to neither
        again = np.zeros(len(window), bool)
        again[whole] = _repeats(window[whole])
        for shift in range(3):
            repeated[shift : len(words) - 2 + shift] |= again
    totals = np.concatenate([[0], np.cumsum(repeated)])

    begin, end = block.line_bounds
    has_word = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[has_word], end[has_word]
    line_owner = np.searchsorted(block.offsets, begin, side="right") - 1
    keys = mix(range_hash(running, begin, end) + line_owner.astype(np.uint64))
    distinct = np.bincount(line_owner[np.unique(keys, return_index=True)[1]], minlength=len(block))
    lines = np.bincount(line_owner, minlength=len(block))
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # Words of neighbouring texts may touch: end and start then cancel out, rightly.
    return {
        "n_words": np.diff(first),
        "word_chars": block.count_per_text(in_word & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.count_per_text(SYMBOLS[block.data]),
        "n_dup_lines": lines - distinct,
        "n_repeat_words": np.diff(totals[first]),
        "n_lines": lines,
    }


def measure_texts(documents: DataFrame) -> DataFrame:
    """doc_id, lang and the measures of each row's whole text; a null text has none of anything."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_measures(block) for block in text_blocks(batch.column(2))]
            if parts:
                columns = [np.concatenate([p[m] for p in parts]).astype(np.int64) for m in MEASURES]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns)], ["doc_id", "lang", *MEASURES])

    schema = "doc_id long, lang string, " + ", ".join(f"{m} long" for m in MEASURES)
    return documents.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(measure, schema)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), k at most n * p: summed from the largest term down.

    >>> round(binomial_tail(1, 4, 0.5), 4)
    0.3125
    """
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def certified_cutoff(good: list[int], bad: list[int], allowed: float, error: float) -> int | None:
    """The step from which to reject, given how many good and bad documents lie at each step.

    Of the certified cut-offs, the one that rejects most bad documents beyond good ones; None
    if no cut-off is certified or none does more good than harm.
    """
    n, wrong, right, best, chosen = sum(good), 0, 0, 0, None
    for step in reversed(range(1, len(good))):
        wrong, right = wrong + good[step], right + bad[step]
        if not n or wrong > n * allowed or binomial_tail(wrong, n, allowed) > error:
            break
        if right - wrong > best:
            best, chosen = right - wrong, step
    return chosen


def rule_step() -> Column:
    """The greatest of the rules' measures, in steps from 0 to STEPS; without words it is 0."""
    worst = F.greatest(*map(F.expr, RULES.values()))
    return F.when(F.col("n_words") > 0, F.least(F.floor(worst * STEPS), F.lit(STEPS))).otherwise(0).cast("int")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, allowed: float, error: float) -> dict[str | None, int]:
    """The step from which each stratum rejects, from all labelled documents; only counts reach the driver."""
    truth = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = (
        measured.where(~F.col("base_failed")).join(truth, "doc_id").groupBy("lang", rule_step().alias("step"))
        .agg(F.count_if(F.col("quality") >= 1).alias("good"), F.count_if(F.col("quality") < 1).alias("bad"))
    )
    tables: dict = defaultdict(lambda: ([0] * (STEPS + 1), [0] * (STEPS + 1)))
    for r in counts.collect():
        good, bad = tables[r.lang]
        good[r.step], bad[r.step] = r.good, r.bad
    found = {lang: certified_cutoff(good, bad, allowed, error / len(tables)) for lang, (good, bad) in tables.items()}
    return {lang: step for lang, step in found.items() if step is not None}


def apply_quality_rules(documents: DataFrame, labels: DataFrame, allowed: float = 0.01, error: float = 0.05) -> DataFrame:
    """Judge every document (doc_id, text, lang) by fixed base rules and certified cut-offs.

    ``base_failed``: under 50 words, or over half of the words in repeated three-word windows.
    Within each language, the rules together reject at most the share ``allowed`` of the good
    documents (labels.quality 1) that pass the base rules, with probability 1 - ``error`` over all
    languages.  A document with several labels counts by the lowest; a null language is a stratum
    of its own.  A language needs ln(error / languages) / ln(1 - allowed) good labelled documents
    for any cut-off, 436 at the defaults and four languages; one with fewer gets none.
    Null texts have no words and fail.  Repeated rows are judged alike; other columns are ignored.
    """
    measured = settled(measure_texts(documents).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    rejected = F.lit(False)
    for lang, step in fit_cutoffs(measured, labels, allowed, error).items():
        rejected = rejected | (F.col("lang").eqNullSafe(F.lit(lang)) & (rule_step() >= step))
    return measured.select("doc_id", *MEASURES[:-1], "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
