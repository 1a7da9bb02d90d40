"""Searches and previews: caller predicates, open ranges, top-n rows and JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException, ParseException


class InvalidPredicateError(ValueError):
    """A search predicate that cannot be evaluated over the table."""


def search_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Every row for which ``predicate`` (a Spark SQL expression or Column) is true.

    NULL and false exclude a row; no match gives an empty result.  A predicate naming an
    unknown column or with bad syntax raises InvalidPredicateError at once.  Predicate
    strings are trusted code: Spark SQL can call functions and subqueries.
    """
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    try:
        result = df.filter(condition)
        result.schema
    except (AnalysisException, ParseException) as exc:
        raise InvalidPredicateError(f"cannot evaluate predicate {predicate!r}: {exc}") from exc
    return result


def open_range(col: Column | str, lo: float, hi: float) -> Column:
    """``lo < col < hi``; both bounds open, NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return (c > F.lit(lo)) & (c < F.lit(hi))


def below(col: Column | str, bound: Column | str) -> Column:
    """``col < bound`` strictly; NULL on either side never matches."""
    c = F.col(col) if isinstance(col, str) else col
    b = F.col(bound) if isinstance(bound, str) else bound
    return c < b


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank column first.

    ``orderBy().limit()`` plans as a bounded top-k per task plus one merge of at most
    ``n`` rows per task, so only the n rows are ever ordered in a single task.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *df.columns)


def json_records(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` as JSON objects, NULL members kept: (position, record)."""
    top = df.orderBy(*order).limit(n)
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *df.columns,
                      record.alias("record"))
