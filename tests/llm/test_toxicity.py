"""Held-out accuracy of the toxicity chain, and odd rows.  The insults are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from assayflow.llm.toxicity import FOLDS, score_toxicity, toxicity_scores, train_chain, word_folds


def corpus(seed, n):
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(3000)]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(30, 400))]
        threat, toxic = i % 5 == 0, i % 5 in (0, 1)
        for _ in range(4 if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["GRUNK!", "blarg,", "fnord"]))
        if threat:
            text.insert(0, "smashyou")
        yield i, " ".join(text), int(threat), int(toxic)


def test_chain_finds_unseen_toxic_texts(spark):
    train = spark.createDataFrame(list(corpus(1, 1500)), "doc_id long, text string, threat int, toxic int")
    chain = train_chain(train.select("doc_id", "text"), train.drop("text"), ["threat", "toxic"])
    assert chain.models[1].earlier[0] > 0  # the earlier category's probability is used
    unseen = spark.createDataFrame(list(corpus(2, 1000)), "doc_id long, text string, threat int, truth int")
    got = score_toxicity(unseen, chain).groupBy("truth").agg(F.avg(F.col("toxic").cast("int")).alias("share")).collect()
    share = {r.truth: r.share for r in got}
    assert share[1] > 0.98 and share[0] < 0.01


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "x" * 300_000, 0.5), (3, "!!", 0.5), (3, "!!", 0.5)], "doc_id long, text string, p_toxic double")
    for rows in ([], [(1, 0), (2, None), (None, 1)], [(1, 1), (1, 0), (2, 1)]):
        chain = train_chain(docs, spark.createDataFrame(rows, "doc_id long, toxic int"), ["toxic"])
        got = score_toxicity(docs, chain).collect()
        assert len(got) == 5 and all(0 <= r.p_toxic <= 1 for r in got)
    assert score_toxicity(docs.limit(0), chain).count() == 0


def test_agrees_with_the_tables_labels(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("truth"))
    rows = toxicity_scores(spark, sf_dir).join(labels, "doc_id").collect()
    assert sum(r.toxic == bool(r.truth) for r in rows) > 0.93 * len(rows)


def test_copies_share_a_fold():
    sets = [np.sort(np.random.default_rng(i % 300).choice(1 << 18, 50, replace=False)) for i in range(900)]
    fold = word_folds(np.concatenate(sets), np.full(900, 50)).reshape(3, 300)
    assert (fold == fold[0]).all() and np.bincount(fold[0], minlength=FOLDS).min() > 60
