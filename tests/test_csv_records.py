"""CSV exports with records that don't fit their header, and files that Spark can or can't split."""

from __future__ import annotations

import os

import pytest

from assayflow.sources.files import load_ragged_csv, records_span_lines, scan_csv, scan_csv_records

# Made up for the test: quotes, commas and line breaks inside fields, records too long and too short.
RAGGED = 'a,b,c\n"1","x, ""y""\nz","q"\n"2","k"\n"3","l","m","?"\n,,\n"4","é\r\nx","m",\n5,5" pipe,"open",x\n5,5" pipe,"open"\n6,"NA",g\n'


def _write(folder: str, text: str) -> str:
    path = os.path.join(folder, "records.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_ragged_records_are_kept_as_text(spark, tmp_out):
    path = _write(tmp_out, RAGGED)
    assert [tuple(r) for r in scan_csv_records(spark, path, {"a": "bigint"}).collect()] == [
        (1, 'x, "y"\nz', "q", False, None), (2, "k", None, False, None), (None, None, None, True, '"3","l","m","?"'), (None, None, None, False, None),
        (None, None, None, True, '"4","é\r\nx","m",'), (None, None, None, True, '5,5" pipe,"open",x'), (5, '5" pipe', "open", False, None),
        (6, None, "g", False, None)]


def test_rejected_records_form_a_reject_set_and_may_fail_the_run(spark, tmp_out):
    path = _write(tmp_out, RAGGED)
    assert load_ragged_csv(spark, path, tmp_out, "too_long").count() == 5
    assert {r["raw"] for r in spark.read.csv(os.path.join(tmp_out, "too_long"), header=True, multiLine=True, escape='"').collect()} == {
        '"3","l","m","?"', '"4","é\r\nx","m",', '5,5" pipe,"open",x'}
    with pytest.raises(ValueError, match="3 records"):
        load_ragged_csv(spark, path, tmp_out, "too_long", fail=True)


@pytest.mark.parametrize(("text", "spans"), [
    ('a,b\n1,"x, y"\n2,"say ""hi"""\n', False), ('a,b\r\n1,"x"\r\n2,\r\n', False), ('a,b\n1,5" pipe\n', False), ('a,b\n,""\n"",\n', False),
    ('a,b\n1,"x\ny"\n', True), ('a,b\n5" pipe,"x\ny"\n', True), ('a,b\n1,"x""\n"\n', True), ('a,b\n1,"x\ry"\n', True),
])
def test_files_are_split_unless_a_record_spans_lines(spark, tmp_out, text, spans):
    path = _write(tmp_out, text)
    assert records_span_lines(spark, path) == spans
    assert scan_csv(spark, path).collect() == scan_csv(spark, path, multiline=True).collect()


def test_large_file_is_split_among_tasks(spark, tmp_out):
    path = _write(tmp_out, "a,b\n" + '1,"two, three"\n' * 100_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        df = scan_csv(spark, path)
        assert df.rdd.getNumPartitions() > 4 and df.count() == 100_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
