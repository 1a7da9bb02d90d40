"""Recall of the permutation index against brute force, exact scores, ties and odd rows."""

import math

import numpy as np
import pytest

from assayflow.llm.neighbours import nearest_embeddings, nearest_vectors

SCHEMA = "vec_id long, vector array<float>, score int"


def brute_force(rows, query, k=10):
    q = np.array(rows[query], float)
    return sorted((math.dist(q, np.array(v, float)), i) for i, v in rows.items() if i != query)[:k]


def test_recall_on_the_table(spark, sf_dir):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()}
    found = {}
    for r in nearest_embeddings(spark, sf_dir).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == {i for i in rows if i % 100 == 0}
    hits = sum(len({i for _, i in found[q]} & {i for _, i in brute_force(rows, q)}) for q in found)
    assert hits >= 0.95 * 10 * len(found)


def test_recall_over_several_blocks(spark):
    centres = np.random.default_rng(5).normal(size=(50, 32))
    noise = np.random.default_rng(6).normal(size=(20_000, 32)) * 0.7
    vectors = (centres[np.arange(20_000) % 50] + noise).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    queries = table.where("vec_id % 400 = 0")
    found = {}
    for r in nearest_vectors(table, queries).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    exact = vectors.astype(float)
    hits = sum(len(found[q] & {int(i) for i in np.argsort(((exact - exact[q]) ** 2).sum(axis=1))[1:11]}) for q in found)
    assert len(found) == 50 and hits >= 0.9 * 500


def test_ties_and_odd_rows(spark):
    rows = {i: [1.0, 0.0] for i in range(40)} | {50: [0.0, 1.0], 51: [3.0, 4.0]}
    bad = [(60, None, 0), (61, [0.0, 0.0], 0), (62, [1.0, None], 0), (63, [math.nan, 1.0], 0), (64, [math.inf, 1.0], 0),
           (65, [1.0, 0.0, 0.0], 0), (66, [], 0), (None, [1.0, 0.0], 0), (3, [1.0, 0.0], 0)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows.items()] + bad, SCHEMA)
    got = nearest_vectors(table, table.where("vec_id in (0, 20, 50, 61)")).orderBy("query_id", "rank").collect()
    for query in (0, 20, 50):
        mine = [r for r in got if r.query_id == query]
        wanted = brute_force(rows, query)
        assert [r.vec_id for r in mine] == [i for _, i in wanted] and [r["rank"] for r in mine] == list(range(1, 11))
        assert [r.score for r in mine] == pytest.approx([d for d, _ in wanted], abs=1e-12)
    assert {r.query_id for r in got} == {0, 20, 50}
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
