"""Repeated-string removal against a plain scan, and the suffix order against sorted()."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayflow.llm import suffixes
from assayflow.llm.suffixes import cut_repeated_bytes, deep_shallow_order, repeated_byte_removal


def expected(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_order_equals_byte_order():
    rng = random.Random(1)
    long = bytes(rng.randrange(3) for _ in range(300))
    strings = [long[: rng.randrange(300)] + bytes(rng.randrange(3) for _ in range(rng.randrange(9))) for _ in range(400)] + [b"", b"", long, long]
    assert [strings[i] for i in deep_shallow_order(strings)] == sorted(strings)


@pytest.mark.parametrize("sorted_runs", [suffixes.SORTED_RUNS, 4, 1])
def test_matches_plain_scan_on_odd_rows(spark, monkeypatch, sorted_runs):
    monkeypatch.setattr(suffixes, "SORTED_RUNS", sorted_runs)
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdefgh üé\n") for _ in range(n))
    passage, tail = noise(150), noise(90)
    texts = [noise(80) + passage + noise(40) for _ in range(6)] + [passage[:70] + noise(9) + passage[60:] + tail for _ in range(5)]
    texts += [passage[20:120], tail + noise(30) + tail, "a" * 500, "ab" * 90, None, "", "short", passage, passage, noise(1)]
    texts += [passage[:k] + "X" + passage[k + 1 :] for k in range(0, 150, 7)]
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)] + [(1, texts[1], len(texts)), (1, "other " + tail, len(texts) + 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = {r.start: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut_repeated_bytes(table, 60).collect()}
    wanted = expected([r[1] for r in rows], 60)
    assert [got[i] for i in range(len(rows))] == wanted
    assert cut_repeated_bytes(table.limit(0), 60).count() == 0


def test_no_task_sorts_a_passage_of_very_many_texts(spark, monkeypatch):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = noise(80)
    texts = [noise(50) + passage[: rng.choice([80, 80, 70])] + noise(50) for _ in range(1500)]
    largest, sort = [], suffixes._sorted_runs

    def watched(runs, length):
        largest.append(runs.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0)
        return sort(runs, length)

    monkeypatch.setattr(suffixes, "_sorted_runs", watched)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut_repeated_bytes(table, 60).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, 60)
    assert max(largest) <= 1000


def test_matches_plain_scan_on_the_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    wanted = {r.doc_id: e for r, e in zip(rows, expected([r.text for r in rows], 400), strict=True)}
    assert {r.doc_id: tuple(r)[1:] for r in repeated_byte_removal(spark, small_dir).collect()} == wanted
