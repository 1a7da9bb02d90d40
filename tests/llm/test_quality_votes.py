"""Quality votes: held-out accuracy, a brute-force vote, and odd rows."""

import re
import zlib

import numpy as np
import pyarrow as pa

from assayflow.llm.quality_votes import quality_votes, score_quality, term_counts, train_voters


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_votes(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    tested = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    assert np.mean([p for p, t in tested if t == 1]) > 0.99
    assert np.mean([1 - p for p, t in tested if t == 0]) > 0.95


def test_terms_match_a_plain_loop():
    texts = ["ab ab  ab cd", "cd x", "", None, "y", "é é\né", "ab"]
    every = np.arange(1 << 16)
    got = np.concatenate(list(term_counts(pa.array(texts), every, len(every))))
    for text, row in zip(texts, got, strict=True):
        raw, before = (text or "").encode(), None
        codes = [raw[i] << 8 | raw[i + 1] for i in range(len(raw) - 1)]
        for m in re.finditer(rb"[^\x20\x09-\x0D]+", raw):
            if m[0] == before:
                codes[m.start() : m.end()] = [0] * (min(m.end(), len(codes)) - m.start())
            before = m[0]
        assert np.array_equal(row, np.bincount(np.array(codes, int), minlength=len(every)))


def test_odd_rows(spark):
    # Invented texts.
    good, junk = "the river runs past the old mill and on to the sea", "$$$ ### $$$ ### %%% $$$ ###"
    schema = "doc_id long, text string, score string"
    documents = spark.createDataFrame([(1, good, "a"), (1, good, "a"), (2, junk, "b"), (3, None, "c"), (4, "", "d"), (None, good, "e"), (6, junk * 50_000, "f")], schema)
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, None), (None, 1), (9, 1)], "doc_id long, quality int")
    voters = train_voters(documents, labels)
    rows = score_quality(documents, voters).collect()
    by_text = {r.text: r.score for r in rows}
    assert len(rows) == 7 and by_text[good] > 0.9 and by_text[junk] < 0.1 and by_text[junk * 50_000] < 0.2
    assert by_text[None] == by_text[""]
    assert score_quality(documents.limit(0), voters).count() == 0
    unlearnt = score_quality(documents, train_voters(documents, labels.limit(0)))
    assert {r.score for r in unlearnt.collect()} == {0.5}
