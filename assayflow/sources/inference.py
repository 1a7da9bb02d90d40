"""Column types found from the values of text columns, for files that declare none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions.parsing import parse_decimal, strip_space


def _whole(text: Column) -> Column:
    return F.when(strip_space(text).rlike("^[+-]?[0-9]+$"), strip_space(text).try_cast("bigint"))


def column_types(df: DataFrame) -> DataFrame:
    """Per text column: inferred_type, filled cells, and lowest and highest value if numeric.

    All values decide: ``long`` if each is a whole number of 64 bits, else ``double`` if each is a
    decimal number (or there are none), else ``string``.  One aggregation over the table.
    """
    figures = lambda c: {
        "filled": F.count(c), "wholes": F.count(_whole(F.col(c))), "numbers": F.count(parse_decimal(c)),
        "least": F.min(parse_decimal(c)), "most": F.max(parse_decimal(c)),
    }
    rows = df.agg(F.array(*(
        F.struct(F.lit(c).alias("column"), *(f.alias(n) for n, f in figures(c).items())) for c in df.columns)).alias("_c"))
    kind = (
        F.when((F.col("filled") > 0) & (F.col("wholes") == F.col("filled")), "long")
        .when(F.col("numbers") == F.col("filled"), "double").otherwise("string")
    )
    numeric = F.col("inferred_type") != "string"
    return rows.select(F.inline("_c")).withColumn("inferred_type", kind).select(
        "column", "inferred_type", "filled", F.when(numeric, F.col("least")).alias("lowest"), F.when(numeric, F.col("most")).alias("highest"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """``df`` with its text columns cast to the types that ``column_types`` finds."""
    kinds = {r["column"]: r["inferred_type"] for r in column_types(df).collect()}
    cast = {"long": lambda c: _whole(F.col(c)), "double": parse_decimal, "string": F.col}
    return df.select(*(cast[kinds[c]](c).alias(c) for c in df.columns))
