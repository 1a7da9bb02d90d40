"""Typing a table of text by its contract: which cells fit, and what happens to the others."""

from __future__ import annotations

import os

import pytest

from assayflow.functions.parsing import parse_integral


def test_whole_numbers_within_64_bits(spark):
    cases = {"300000001": 300000001, "300000001.0": 300000001, "+3e2": 300, "1.5e1": 15, "-9223372036854775808": -2**63, " 5. ": 5, "0.0": 0,
             "9223372036854775808": None, "1.5": None, "1e-30": None, "1.0000000000000000000001": None, "1e40": None, "": None, "x": None, "NaN": None, ".": None}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_integral("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in got} == cases
