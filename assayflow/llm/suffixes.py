"""Removal of long byte strings that occur more than once, by sorting suffixes.

Sorting every suffix of a corpus would move many times its size.  Instead, each window of
``length`` bytes picks an anchor: its gram with the smallest hash.  Equal windows pick equal
anchors, so a window can only repeat where an anchor does.  Neighbouring windows with one
anchor form a run.  Runs that occur whole more than once are repeated throughout and need only
counting; where an anchor stands in different runs, the suffixes at the anchor and the reversed
texts before it are sorted, and their common prefixes tell which windows repeat.  Anchors of too
many runs for one task are settled by grouping parts of the runs instead.

The sort is deep-shallow: multikey quicksort down to a shallow depth, then blind tries for
groups whose common prefix is longer.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayflow.llm.common import read_table, settled, text_digest
from assayflow.llm.textarrays import BLOCK_BYTES, BYTE_CODES, TextBlock, range_hash, text_blocks

GRAM = 32
SHALLOW = 64
SORTED_RUNS = 1000  # of one anchor, in one task


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """The group in order.  A node is [depth, {byte there: child}]; a child is a node or [-1, equal strings].

    The search compares single bytes only; one full comparison with the leaf it ends at then
    tells where the new string branches off.
    """
    byte = lambda s, depth: s[depth] if depth < len(s) else -1
    root = [-1, [group[0]]]
    for i in group[1:]:
        new = strings[i]
        leaf = root
        while leaf[0] >= 0:
            leaf = leaf[1].get(byte(new, leaf[0])) or next(iter(leaf[1].values()))
        other = strings[leaf[1][0]]
        shared = common_prefix(new, other)
        if shared == len(new) == len(other):
            leaf[1].append(i)
            continue
        node = root
        while 0 <= node[0] < shared:
            node = node[1][byte(new, node[0])]
        if node[0] == shared:
            node[1][byte(new, shared)] = [-1, [i]]
        else:
            node[:] = [shared, {byte(other, shared): node[:], byte(new, shared): [-1, [i]]}]
    out, stack = [], [root]
    while stack:
        depth, below = stack.pop()
        if depth < 0:
            out += below
        else:
            stack += [below[b] for b in sorted(below, reverse=True)]
    return out


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """Positions of the strings in byte order.

    >>> deep_shallow_order([b"b", b"ab", b"a", b"b"])
    [2, 1, 0, 3]
    """
    out: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            out += group
        elif depth >= SHALLOW:
            out += blind_trie_order(strings, group)
        else:
            # Eight bytes serve as one character; a string that ends sorts before longer ones.
            keys = [strings[i][depth : depth + 8] for i in group]
            pivot = keys[len(keys) // 2]
            less = [i for i, k in zip(group, keys, strict=True) if k < pivot]
            equal = [i for i, k in zip(group, keys, strict=True) if k == pivot]
            more = [i for i, k in zip(group, keys, strict=True) if k > pivot]
            stack += [(more, depth), (equal, depth + 8 if len(pivot) == 8 else SHALLOW), (less, depth)]
    return out


def _classes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rank order, and each string's common prefix with the one before it in order."""
    order = deep_shallow_order(strings)
    return np.array(order), np.array([0] + [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:], strict=False)])


def repeated_windows(texts: list[bytes], anchors: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each run's text, the first and last starts of its windows that another of the runs holds too.

    A window that starts ``o`` bytes before the anchor repeats if another run agrees on those
    ``o`` bytes and on the ``length - o`` after them.
    """
    order, after = _classes([t[a:] for t, a in zip(texts, anchors, strict=True)])
    back_order, before = _classes([t[:a][::-1] for t, a in zip(texts, anchors, strict=True)])
    repeated = [np.zeros(len(t) - length + 1, bool) for t in texts]
    right, left = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    # Which runs agree changes only where o passes a common prefix, so one o stands for a stretch.
    bounds = np.unique(np.concatenate([[0, max(anchors) + 1], length - after, before + 1]))
    bounds = bounds[(bounds >= 0) & (bounds <= max(anchors) + 1)].tolist()
    for o, following in zip(bounds, bounds[1:], strict=False):
        right[order] = np.cumsum(after < length - o)
        left[back_order] = np.cumsum(before < o)
        _, group, size = np.unique(right * len(texts) * 2 + left, return_inverse=True, return_counts=True)
        for i in np.flatnonzero(size[group] > 1).tolist():
            repeated[i][max(0, anchors[i] - following + 1) : max(0, anchors[i] - o + 1)] = True
    return [_spans(r) for r in repeated]


def _spans(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each stretch of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True))


def _pair_windows(texts: list[bytes], anchors: list[int], length: int) -> list[list[tuple[int, int]]]:
    """``repeated_windows`` for two runs, where both orders are one comparison each."""
    (a, b), (i, j) = texts, anchors
    after, before = common_prefix(a[i:], b[j:]), common_prefix(a[:i][::-1], b[:j][::-1])
    spans = [(max(0, at - before), min(len(t) - length, at - length + after)) for t, at in zip(texts, anchors, strict=True)]
    return [[s] if s[0] <= s[1] else [] for s in spans]


def anchored_runs(block: TextBlock, length: int) -> tuple[np.ndarray, ...]:
    """Of a block: each run's text number, first window start, number of further starts, anchor
    place in the run, anchor hash and hash of all the run's bytes."""
    n, grams_per_window = len(block.data), length - GRAM + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    running = block.running_hash(BYTE_CODES)
    at = np.arange(n - GRAM + 1)
    grams = range_hash(running, at, at + GRAM)
    place_bits = np.uint64((1 << int(n).bit_length()) - 1)
    packed = (grams & ~place_bits) | at.astype(np.uint64)  # of equal grams the first is smallest
    padded = np.full(-(-len(packed) // grams_per_window) * grams_per_window, np.iinfo(np.uint64).max)
    padded[: len(packed)] = packed
    tiles = padded.reshape(-1, grams_per_window)
    ahead = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(tiles, axis=1).ravel()
    windows = n - length + 1
    chosen = np.minimum(ahead[:windows], behind[grams_per_window - 1 : grams_per_window - 1 + windows]) & place_bits

    text = np.flatnonzero(np.diff(block.offsets) >= length)
    begin, end = block.offsets[text], block.offsets[text + 1] - length
    changes = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
    inside = np.searchsorted(begin, changes, side="right") - 1
    changes = changes[(inside >= 0) & (changes <= end[inside])] if len(text) else changes[:0]
    first = np.union1d(begin, changes)
    owner = np.searchsorted(begin, first, side="right") - 1
    last = np.minimum(np.append(first[1:], n) - 1, end[owner])
    anchor = chosen[first].astype(np.int64)
    return text[owner], first - begin[owner], last - first, anchor - first, grams[anchor], range_hash(running, first, last + length)


def _segments(block: TextBlock, length: int) -> Iterator[tuple[int, TextBlock]]:
    """A block as it is, or one very long text in overlapping parts that hold each window once."""
    if len(block.data) <= 2 * BLOCK_BYTES:
        yield 0, block
        return
    for start in range(0, len(block.data) - length + 1, BLOCK_BYTES):
        part = block.data[start : start + BLOCK_BYTES + length - 1]
        yield start, TextBlock(block.first_row, part, np.array([0, len(part)]))


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """Every run: doc_id, digest, start, shape (further starts and anchor place), anchor, content."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                for base, part in _segments(block, length):
                    text, start, more, place, anchor, content = anchored_runs(part, length)
                    rows = pa.array(text + block.first_row)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start + base),
                        pa.array(more * length + place), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    ], ["doc_id", "digest", "start", "shape", "anchor", "content"])

    return documents.select("doc_id", "_digest", "text").mapInArrow(
        find, "doc_id long, digest long, start long, shape long, anchor long, content long")


def _sorted_runs(runs: DataFrame, length: int) -> DataFrame:
    """Repeated window starts of runs (anchor, content, shape, bytes) that share an anchor."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        names = ["anchor", "content", "first", "last"]
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * 4)], names)
        for anchor, group in groupby(rows(batches), key=lambda r: r[0]):
            _, contents, shapes, texts = zip(*group, strict=True)
            if len(texts) > 1:
                find = _pair_windows if len(texts) == 2 else repeated_windows
                for content, spans in zip(contents, find(list(texts), [s % length for s in shapes], length), strict=True):
                    out += [(anchor, content, a, b) for a, b in spans]
            if len(out) > 20_000:
                yield pack()
                out = []
        yield pack()

    return runs.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(
        compare, "anchor long, content long, first long, last long")


def _grouped_runs(runs: DataFrame, length: int) -> DataFrame:
    """What ``_sorted_runs`` returns, for settled runs of anchors with any number of them.

    A window's offset is its distance before the anchor.  Windows with offsets in one range share
    the bytes of a core, so a run whose core is unlike all others repeats nothing there, and runs
    that agree on all bytes of the range repeat all of it.  Windows are compared one by one only
    where cores agree and the bytes around them don't.  Each comparison is a grouping by 64-bit
    hashes within the anchor, so no task holds an anchor's runs.  Runs that are ``whole`` repeated
    are compared with, but not returned.
    """
    step = math.isqrt(length)
    some = lambda start, size: F.xxhash64(F.substring("bytes", F.expr(f"int({start} + 1)"), F.expr(f"int({size})")))
    runs = runs.select("anchor", "content", "whole", "bytes", F.expr(f"shape % {length}").alias("place"), F.expr(f"shape div {length}").alias("more"))
    part = ["anchor", "range", "core", "near", "far", "around"]
    parts = (
        runs.withColumn("range", F.explode(F.expr(f"sequence((place - more) div {step}, place div {step})")))
        .withColumn("near", F.expr(f"greatest(place - more, range * {step})"))
        .withColumn("far", F.expr(f"least(place, range * {step} + {step - 1})"))
        .withColumn("core", some(f"place - range * {step}", length - step + 1))
        .withColumn("around", some("place - far", f"{length} + far - near"))
        .select(*part, "content", "whole", "place")
    )
    alike = parts.groupBy(part).agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("content"))
    unclear = alike.groupBy("anchor", "range", "core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    windows = (
        alike.join(unclear, ["anchor", "range", "core"], "left_semi").select("anchor", "content", "near", "far", "n")
        .join(runs, ["anchor", "content"]).withColumn("offset", F.explode(F.sequence("near", "far")))
        .select("anchor", "content", "whole", "n", "place", "offset", some("place - offset", length).alias("window"))
    )
    again = windows.groupBy("anchor", "offset", "window").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    single = windows.where("n = 1 and not whole").join(again, ["anchor", "offset", "window"], "left_semi")
    ranges = parts.where("not whole").join(alike.where("n > 1").select(part), part, "left_semi")
    starts = F.flatten(F.transform(F.collect_list(F.struct("first", "last")), lambda s: F.sequence(s["first"], s["last"])))
    return (
        single.selectExpr("anchor", "content", "place - offset as first", "place - offset as last")
        .union(ranges.selectExpr("anchor", "content", "place - far as first", "place - near as last"))
        .groupBy("anchor", "content").agg(starts.alias("starts"))
        .select("anchor", "content", F.explode(F.arrays_zip(
            F.expr("array_sort(array_except(starts, transform(starts, s -> s + 1)))").alias("first"),
            F.expr("array_sort(array_except(starts, transform(starts, s -> s - 1)))").alias("last"))).alias("stretch"))
        .select("anchor", "content", "stretch.first", "stretch.last")
    )


def cut_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are their UTF-8 bytes (null: none); strings never cross rows, may overlap, and are
    judged on the input.  Adds n_bytes, n_removed, n_spans (removed stretches) and kept_sha256
    (of the bytes left) to the rows of ``documents`` (doc_id, text, any others), and sets text to
    the bytes left, without characters that were cut in half.  Repeated rows repeat each other's
    strings and are cut alike; rows without an id are treated like any other.
    """
    plain = documents.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    docs = plain.withColumn("_digest", text_digest(F.col("text")))
    found = _runs(docs, length)
    # Few anchors occur twice.  Finding the runs again costs less than keeping them all.
    recurring = settled(
        found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") < F.max("content")).alias("varied"))
        .where("n > 1").select("anchor", "varied", (F.col("varied") & (F.col("n") > SORTED_RUNS)).alias("crowded"))
    )
    runs = settled(found.join(recurring, "anchor"))
    where = ["doc_id", "digest", "start", "shape"]
    kinds = runs.groupBy("anchor", "content", "varied", "crowded").agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in where))
    wanted = kinds.where("varied").select("anchor", "content", "crowded", (F.col("n") > 1).alias("whole"), *(F.col(c).alias(f"_at_{c}") for c in where))
    in_row = lambda doc_id, digest: docs["doc_id"].eqNullSafe(F.col(doc_id)) & (docs["_digest"] == F.col(digest))
    slices = docs.join(wanted, in_row("_at_doc_id", "_at_digest")).select(
        "anchor", "content", "crowded", "whole", F.col("_at_shape").alias("shape"),
        F.substring(docs["text"].cast("binary"), (F.col("_at_start") + 1).cast("int"), F.expr(f"int(_at_shape div {length}) + {length}")).alias("bytes"))
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("first"), F.expr(f"shape div {length}").alias("last"))
    of_run = ["anchor", "content", "shape", "bytes"]
    if recurring.where("crowded").isEmpty():
        repeated = whole.union(_sorted_runs(slices.select(of_run), length))
    else:
        slices = settled(slices)
        repeated = whole.union(_sorted_runs(slices.where("not crowded").select(of_run), length)).union(
            _grouped_runs(slices.where("crowded"), length))
    marks = (
        runs.select("doc_id", "digest", "start", "anchor", "content").join(repeated, ["anchor", "content"])
        .groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_of"))
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + length).alias("b"))).alias("_marks"))
    )
    marked = docs.join(marks, in_row("_id", "_of"), "left")
    columns = plain.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column("text"), batch.column("_marks"), strict=True):
                raw, pieces, end, removed, count = (text.as_py() or "").encode(), [], 0, 0, 0
                if spans.is_valid:
                    bounds = spans.values.flatten()
                    order = np.argsort(begins := bounds[0].to_numpy())
                    reach = np.maximum.accumulate(bounds[1].to_numpy()[order])
                    begins = begins[order]
                    gaps = np.flatnonzero(begins[1:] > reach[:-1])
                    for a, b in zip(begins[np.append(0, gaps + 1)].tolist(), reach[np.append(gaps, len(reach) - 1)].tolist(), strict=True):
                        pieces.append(raw[end:a])
                        end, removed, count = b, removed + b - a, count + 1
                left = b"".join([*pieces, raw[end:]])
                found.append((left.decode(errors="ignore"), len(raw), removed, count, hashlib.sha256(left).hexdigest()))
            text, *rest = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(text, pa.string()) if c == "text" else batch.column(c) for c in columns]
                + [pa.array(x, t) for x, t in zip(rest, [pa.int64()] * 3 + [pa.string()], strict=True)],
                [*columns, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    added = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string").fields
    return marked.select(*(docs[c] for c in columns), "_marks").mapInArrow(cut, StructType(plain.schema.fields + added))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, those removed as repeated elsewhere, and the digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeated_bytes(documents).drop("text")
