"""Quality measures against a plain count, and the error bound of the cut-offs."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from assayflow.llm.quality_rules import apply_quality_rules, binomial_tail, certified_cutoff, quality_rules, text_measures
from assayflow.llm.textarrays import text_blocks

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_a_plain_count(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for r in quality_rules(spark, sf_dir).collect():
        assert tuple(r)[1:7] == expected(texts[r.doc_id]), r.doc_id
        assert not (r.kept and r.base_failed)


def test_odd_rows(spark):
    texts = [None, "", " \n\t", "a b c a b c", "\n\na\na\n a\n", "é ü x 漢字 #", "w " * 60, "long" * 100_000, "end", "start\nend", "x\x0by\x0cz", "last"]
    rows = [(i, t, None, 1, True) for i, t in enumerate(texts)] + [(None, "a b", "en", 1, True)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, kept boolean")
    labels = spark.createDataFrame([(0, None), (None, 1), (3, 1), (3, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in apply_quality_rules(docs, labels).collect() if r.doc_id is not None}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: expected(t) for i, t in enumerate(texts)}
    assert apply_quality_rules(docs, labels.limit(0)).count() == len(rows)
    assert apply_quality_rules(docs.limit(0), labels).count() == 0


def test_windows_end_with_their_text():
    """The words x y z stand once in the second text, and once more across the border."""
    texts = ["q x y", "z a x y z", "z a x y z a x"]
    (block,) = text_blocks(pa.array(texts))
    assert text_measures(block)["n_repeat_words"].tolist() == [expected(t)[4] for t in texts]


def test_binomial_tail_is_exact():
    assert binomial_tail(0, 100, 0.01) == pytest.approx(0.99**100)
    assert binomial_tail(3, 10, 0.5) == pytest.approx(176 / 1024)


def test_cutoffs_rarely_exceed_the_allowed_share():
    """Good documents reach the top step with probability 2%, above the allowed 1%: certify in under 5% of draws."""
    random = np.random.default_rng(3)
    certified = 0
    for _ in range(400):
        wrong = int(random.binomial(1000, 0.02))
        certified += certified_cutoff([1000 - wrong, wrong], [0, 500], 0.01, 0.05) is not None
    assert certified < 20
    assert certified_cutoff([10_000, 0, 5], [0, 0, 300], 0.01, 0.05) == 2
    assert certified_cutoff([20, 0], [0, 5], 0.01, 0.05) is None


def test_verdicts_match_a_plain_certification(spark, data_root):
    """Enough labels for cut-offs; each language's rules share one, found by going through all of them in turn."""
    folder = f"{data_root}/sf0.1"
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = {r.doc_id: r for r in quality_rules(spark, folder).collect()}
    lines = dict(spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text").rdd.map(
        lambda r: (r.doc_id, sum(1 for x in (r.text or "").split("\n") if x.strip()))).collect())

    def worst(r):
        return min(int(max(r.n_symbols / r.word_chars, r.n_dup_lines / lines[r.doc_id], r.n_repeat_words / r.n_words, r.word_chars / r.n_words / 50) * 100), 100)

    strata = {langs[i] for i, r in rows.items() if i in labels and not r.base_failed}
    cutoffs = {}
    for lang in strata:
        held = [(worst(rows[i]), q) for i, q in labels.items() if langs[i] == lang and not rows[i].base_failed]
        n, best = sum(q for _, q in held), 0
        for step in range(100, 0, -1):
            wrong, right = (sum(s >= step and q == x for s, q in held) for x in (1, 0))
            if sum(math.comb(n, k) * 0.01**k * 0.99 ** (n - k) for k in range(wrong + 1)) > 0.05 / len(strata):
                break
            if right - wrong > best:
                best, cutoffs[lang] = right - wrong, step
    assert len(cutoffs) >= 3
    assert all(r.kept == (not r.base_failed and worst(r) < cutoffs.get(langs[i], 101)) for i, r in rows.items())
