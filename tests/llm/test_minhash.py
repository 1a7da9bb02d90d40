"""Near-duplicate groups against an exact comparison of all pairs, and odd rows."""

import random
import re

from assayflow.llm.minhash import link_near_duplicates, near_duplicates, shared_counts


def expected(rows, width, percent):
    """component of each id, from every pair's full shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    home = {i: i for i in sets}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both) and home[i] != home[j]:
                low, high = sorted((home[i], home[j]))
                home = {k: low if h == high else h for k, h in home.items()}
    return {i: (len(sets[i]), home[i], home[i] == i) for i in sets}


def test_matches_all_pairs_on_the_table(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(spark, sf_dir).collect()} == expected(rows, 3, 85)


def test_large_family_of_near_copies(spark):
    """More near copies than a block holds, many of them just under the limit."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(600):
        words = list(base)
        for k in rng.sample(range(120), rng.randint(0, 6)):
            words[k] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    got = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    wanted = expected(rows, 3, 85)
    assert sum(tuple(r)[1:] != wanted[r.doc_id] for r in got) == 0


def test_odd_rows(spark):
    text = "One two three four five six seven eight nine ten"
    rows = [(4, text), (2, text.upper()), (3, f"  {text}\n"), (5, "one two"), (6, "ONE\ttwo"), (7, None), (8, ""), (9, " "),
            (10, "z " * 100_000), (11, "z"), (None, text), (None, None), (4, text)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = sorted((tuple(r) for r in link_near_duplicates(table).collect()), key=str)
    single = lambda i, n: (i, n, i, True)
    assert got == sorted([(4, 6, 2, False)] * 2 + [(2, 6, 2, True), (3, 6, 2, False), (5, 1, 5, True), (6, 1, 5, False), single(7, 0), single(8, 0),
                          single(9, 0), single(10, 1), single(11, 1), single(None, 6), single(None, 0)], key=str)
    assert link_near_duplicates(table.limit(0)).count() == 0


def test_both_ways_of_counting_agree():
    import numpy as np

    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 20_000, rng.integers(0, 3000), dtype=np.uint64)) for _ in range(12)]
    wanted = [[len(set(a.tolist()) & set(b.tolist())) for b in sets[6:]] for a in sets[:6]]
    assert shared_counts(sets[:6], sets[6:]).tolist() == wanted
