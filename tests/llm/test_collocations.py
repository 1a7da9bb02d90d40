"""Collocations against plain counting, and the summaries' guarantee."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from assayflow.llm import collocations
from assayflow.llm.collocations import Sequences, Summary, _blocks, document_collocations, mine_collocations


def expected(rows, least=30, best=2000):
    f, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        n[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * counts[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("mass", [collocations.SUMMARY_MASS, 1 << 17])
def test_matches_plain_counts_on_the_table(spark, sf_dir, monkeypatch, mass):
    monkeypatch.setattr(collocations, "SUMMARY_MASS", mass)  # the smaller mass spreads the hashes over many summaries
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text").collect()]
    got = document_collocations(spark, sf_dir)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_matches_plain_counts_on_odd_rows(spark):
    # Invented texts: pieces, tabs, capitals, texts that meet without a blank, repeated words.
    rows = [("en", "New  York\tCity is big. New York, is"), ("en", "new york city"), ("en", "x" * 100_000), (None, "ab ab ab ab ab"), ("und", "ab ab\nab"),
            ("de", None), ("de", ""), ("de", "Öl Öl; öl Öl"), ("en", "city new york city is"), ("en", "big new york")] * 2
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, a int, words int")
    for least, best in ((1, 2000), (3, 4), (4, 2000)):
        assert sorted(map(tuple, mine_collocations(table, least, best).collect())) == expected(rows, least, best)
    assert mine_collocations(table.limit(0)).count() == 0


def test_frequent_hashes_survive_merging():
    random, exact, least = np.random.default_rng(3), Counter(), 30
    batches = [np.unique((random.pareto(0.6, 20_000) * 50).clip(0, 2**31).astype(np.uint32), return_counts=True) for _ in range(40)]
    mass = sum(int(c.sum()) for _, c in batches)
    summary = Summary(mass // least + 1)
    for hashes, counts in batches:
        summary.add(hashes, counts)
        summary.merge()
        exact.update(dict(zip(hashes.tolist(), counts.tolist(), strict=True)))
    held = dict(zip(*(x.tolist() for x in summary.merge()), strict=True))
    assert summary.lost < least and len(held) <= summary.capacity
    assert all(n - summary.lost <= held.get(h, 0) <= n for h, n in exact.items())
    assert all(h in held for h, n in exact.items() if n >= least)


def test_long_texts_are_hashed_in_small_blocks():
    text = "some words, made up " * 5_000
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 80), pa.array([text] * 80)], ["lang", "text"])
    tracemalloc.start()
    try:
        words = sum(len(Sequences(block, languages).starts) for block, languages in _blocks(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 80 * 20_000
    assert peak < 100e6, peak
