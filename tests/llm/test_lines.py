"""Common-line removal against a plain loop over invented documents."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from assayflow.llm.lines import common_line_removal, drop_common_lines

BLANK = " \t\n\x0b\x0c\r"


def expected(rows, least=3):
    keys = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK)) for line in (text or "").split("\n")]
    holders = defaultdict(set)
    for doc_id, text in rows:
        for key in keys(text):
            if len(key) >= 20:
                holders[key].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        common = lambda key: len(holders.get(key, ())) >= least and doc_id != max(x for x in holders[key] if x is not None)
        kept = [line for line, key in zip(lines, keys(text), strict=True) if not common(key)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_matches_plain_loop_on_odd_rows(spark):
    shared, umlaut = "This line stands in many texts", "  ÄÖÜ this one differs by Case only "
    rows = [
        (1, f"{shared}\nown line of the first text\n{shared}"),
        (2, f"\t{shared.upper()} \r\n{umlaut}\nshort\n"),
        (3, f"{shared}\n{umlaut.lower().replace('äöü', 'ÄÖÜ')}\nshort"),
        (4, f"{umlaut}\n\nshort\n{shared}"),
        (5, None), (6, ""), (7, "\n"), (8, "x" * 200_000), (None, f"{shared}\nwithout an id"), (1, f"again one\n{shared}"),
        (2, f"\t{shared.upper()} \r\n{umlaut}\nshort\n"),
    ]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n_docs int, n_lines int")
    got = drop_common_lines(table)
    assert got.columns == ["doc_id", "text", "n_docs", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=str) == expected(rows)
    assert drop_common_lines(table.limit(0)).count() == 0


def test_matches_plain_loop_on_the_table(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    wanted = [(a, b, c, hashlib.sha256(t.encode()).hexdigest()) for a, b, c, t in expected(rows)]
    assert sorted((tuple(r) for r in common_line_removal(spark, sf_dir).collect()), key=str) == sorted(wanted, key=str)


def test_runs_without_python(spark, sf_dir):
    plan = common_line_removal(spark, sf_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
