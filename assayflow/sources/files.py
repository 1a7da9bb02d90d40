"""Readers and writers for the CSV and Parquet files the sample-tracking jobs exchange.

CSV is read with every column as text, so that values survive exactly and types are
applied by name afterwards (a schema handed to the CSV reader binds by position).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from assayflow.functions.missing import null_tokens
from assayflow.sources.inference import with_inferred_types
from assayflow.sources.paths import exists

# Options shared by reader and writer so that a written CSV reads back unchanged: quotes
# are doubled inside quoted fields, no white space is trimmed, nulls become empty fields.
_CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "enforceSchema": "false",
}
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def _require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input {path} not found")


# One field after its comma: quoted, with quotes doubled inside, or plain text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f",(?:{_QUOTED}|[^,]*+)"
_WHOLE_LINE = f'^(?:,(?:{_QUOTED}(?=,|$)|[^,"][^,]*+|(?=,|$)))++$'
_RAW_COLUMN, _REJECTED = "_raw_record", "_too_long"


def records_span_lines(spark: SparkSession, path: str) -> bool:
    """True if a record of the CSV files at ``path`` may go on after a line break.

    Reads the files as lines, by many tasks, up to the first line whose last quoted field stays open.
    """
    line = F.regexp_replace("value", "\r$", "")
    lone_break = F.instr(line, "\r") > 0
    return not spark.read.text(path, lineSep="\n").where(
        lone_break | ((F.instr(line, '"') > 0) & ~F.concat(F.lit(","), line).rlike(_WHOLE_LINE))).isEmpty()


def _read_csv(spark: SparkSession, path: str, multiline: bool | None, keep_raw: bool = False) -> DataFrame:
    """The CSV files at ``path`` as text columns; with ``keep_raw``, also the text of records that don't fit the header."""
    _require_path(spark, path)
    if multiline is None:
        multiline = records_span_lines(spark, path)
    options = dict(_CSV_READ_OPTIONS, multiLine="true" if multiline else "false")
    header = spark.read.options(**options).csv(path).columns
    if keep_raw:
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RAW_COLUMN, "columnPruning": "false"}
        header = [*header, _RAW_COLUMN]
    schema = StructType([StructField(name, StringType(), True) for name in header])
    return spark.read.options(**options).schema(schema).csv(path)


def _typed(df: DataFrame, types: Mapping[str, DataType | str] | None) -> DataFrame:
    """The columns named in ``types`` cast by name, the others as they are."""
    types = dict(types or {})
    unknown = set(types) - set(df.columns)
    if unknown:
        raise ValueError(f"typed columns {sorted(unknown)} are not in the header")
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType | str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a headed CSV export with missing-value tokens as NULL.

    All columns are read as text; the tokens (and empty fields) become NULL; then the
    columns named in ``types`` are cast by name with ``try_cast``.  Columns not named stay
    text.  Rows are neither dropped nor merged.  A missing path raises FileNotFoundError, and a
    record with more or fewer fields than the header fails the query (see :func:`scan_csv_records`).

    Spark splits large files among tasks only if no record spans several lines.  By default a first
    pass over the lines finds that out; ``multiline`` saves the pass where it is known.
    """
    return _typed(null_tokens(_read_csv(spark, path, multiline)), types)


def scan_csv_records(spark: SparkSession, path: str, types: Mapping[str, DataType | str] | None = None,
                     multiline: bool | None = None) -> DataFrame:
    """Read a headed CSV export whose records may have too few or too many fields.

    Adds two columns to those of :func:`scan_csv`.  A record with more fields than the header is
    ``rejected``: its columns are NULL, and ``raw`` holds its exact text without the final line break.
    Fields that a shorter record lacks are NULL.
    """
    records = _records(spark, path, multiline)
    columns = records.columns[:-2]
    values = _typed(null_tokens(records), types)
    return values.select(
        *(F.when(~F.col(_REJECTED), F.col(c)).alias(c) for c in columns),
        F.col(_REJECTED).alias("rejected"), F.when(F.col(_REJECTED), F.col(_RAW_COLUMN)).alias("raw"))


def _records(spark: SparkSession, path: str, multiline: bool | None) -> DataFrame:
    """Records as far as they fit the header, the raw text of those that don't, and whether they are too long."""
    df = _read_csv(spark, path, multiline, keep_raw=True)
    too_long = F.regexp_count(F.concat(F.lit(","), F.col(_RAW_COLUMN)), F.lit(_FIELD)) >= len(df.columns)
    # Spark refuses a query that reads nothing but the raw text, so the flag reads the first field, too.
    return df.withColumn(_REJECTED, F.coalesce(too_long, F.char_length(df.columns[0]) < 0, F.lit(False)))


def load_ragged_csv(spark: SparkSession, path: str, anomaly_dir: str, name: str, types: Mapping[str, DataType | str] | None = None,
                    fail: bool = False) -> DataFrame:
    """The good records of a headed CSV export, after writing the rejected ones as a reject set.

    The set ``name`` under ``anomaly_dir`` holds each rejected record's raw text.  With ``fail``, any
    such record then raises ValueError.
    """
    records = _records(spark, path, None)
    found = sink_reject_set(records.where(_REJECTED).select(F.col(_RAW_COLUMN).alias("raw")), anomaly_dir, name)
    if found and fail:
        raise ValueError(f"{found} records of {path} have more fields than its header; see {name}")
    return scan_csv_records(spark, path, types).where("not rejected").drop("rejected", "raw")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet unchanged; a missing path raises FileNotFoundError."""
    _require_path(spark, path)
    return spark.read.parquet(path)


def load_dataset(spark: SparkSession, path: str, types: Mapping[str, DataType | str] | None = None,
                 multiline: bool | None = None, infer_types: bool = False) -> DataFrame:
    """Load a dataset by the lower-cased text after the last '.' of its path.

    ``csv`` reads a headed CSV as :func:`scan_csv` does, with its ``types`` and ``multiline``
    (``infer_types`` reads it once more to find the types of all columns from their values);
    ``parquet`` reads Parquet; any other extension raises ValueError naming it.  No cleaning beyond that happens here.
    """
    extension = os.path.basename(path.rstrip("/")).rsplit(".", 1)[-1].lower() if "." in path else ""
    if extension == "csv":
        df = scan_csv(spark, path, types, multiline)
        return with_inferred_types(df) if infer_types else df
    if extension == "parquet":
        return scan_parquet(spark, path)
    raise ValueError(f"unsupported file extension: {extension!r}")


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def sink_csv(df: DataFrame, path: str) -> None:
    """Replace the headed CSV dataset at ``path``; nulls are written as empty fields."""
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a data folder (``<data_dir>/<name>.parquet``)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"table {name} not found under {data_dir}") from exc


def sink_reject_set(df: DataFrame, anomaly_dir: str, name: str) -> int:
    """Write a named reject set as headed CSV under ``anomaly_dir/name`` and return its size.

    The set is replaced on every run, also when empty, so no stale rows survive a clean
    run.  Rows are counted by an observed metric while they are written, so reporting the
    size costs no second pass.
    """
    observation = Observation(f"reject_set_{name}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    sink_csv(observed, f"{anomaly_dir.rstrip('/')}/{name}")
    return int(observation.get.get("rows", 0))
