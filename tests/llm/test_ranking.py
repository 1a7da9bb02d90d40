"""Ranked search against a plain scoring loop."""

import math
import re
from collections import Counter

import numpy as np

from assayflow.llm.ranking import BestFound, rank_documents, ranked_benchmark_search, search_masks

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(documents, items):
    counts = [(doc_id, Counter(found)) for doc_id, text in documents if doc_id is not None and (found := terms(text))]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holders, out = Counter(t for _, c in counts for t in c), []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m, score = 10 + 90 * sum(c.values()) * n_docs // length, 0
            for t in set(terms(text)) & c.keys():
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:10], 1)]
    return sorted(out)


def test_matches_plain_loop_on_the_tables(spark, sf_dir):
    load = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").select(key, "text").collect()]
    got = ranked_benchmark_search(spark, sf_dir)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(load("documents", "doc_id"), load("benchmark", "item_id"))


def test_matches_plain_loop_on_odd_rows(spark):
    many = " ".join(f"w{i}" for i in range(150))  # more terms than one machine word has bits
    documents = [(1, "Red fox, red den"), (2, "red FOX"), (2, "red FOX"), (3, None), (4, ""), (5, "…"), (None, "red fox"), (7, "Ärger Über öl 42"),
                 (8, many + " red"), (9, many.upper()), (10, "the " * 60_000 + "fox")] + [(20 + i, "red fox") for i in range(15)]
    items = [("a", "fox Fox RED"), ("b", None), ("c", ""), ("d", "Über 42 42!"), ("e", many), ("f", "absent")]
    table = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int")
    queries = spark.createDataFrame([*items, (None, "fox")], "item_id string, text string")
    assert sorted(map(tuple, rank_documents(table, queries).collect())) == expected(documents, items)
    assert rank_documents(table.limit(0), queries).count() == 0
    assert rank_documents(table, queries.limit(0)).count() == 0


def test_masks_that_cannot_win_are_not_scored():
    parts = np.zeros((5_000, 3), np.int64)
    parts[:, 0] = 1
    parts[:20] = 9
    found = BestFound()
    scored = search_masks(found, parts, np.array([1, 5, 5]), np.arange(5_000))
    assert found.ids.tolist() == list(range(10)) and scored == 5_000  # both masks fit into the first step
    assert search_masks(found, parts, np.array([1, 5, 5]), np.arange(5_000) + 5_000) == 5_000
    assert search_masks(found, parts[20:], np.array([1, 5, 5]), np.arange(4_980)) == 0
