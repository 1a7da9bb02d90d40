"""Data-quality profiles: missing cells, surplus copies, value counts, histograms, box stats.

Each profile is a single aggregation over the whole table (never a preview) whose partial
aggregates combine map-side, so the shuffle carries one small row per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from assayflow.operators.ranks import running_totals


def _missing(df: DataFrame, name: str) -> Column:
    """True where the cell is NULL (or NaN for a floating column)."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    return (c.isNull() | F.isnan(c)) if isinstance(dtype, (DoubleType, FloatType)) else c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """(column, missing) for every column with at least one missing cell, in one pass."""
    counts = df.agg(*[F.count(F.when(_missing(df, c), F.lit(1))).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"))
                      for i, c in enumerate(df.columns)])
    return counts.select(F.inline(pairs)).filter(F.col("missing") > 0)


def token_profile(df: DataFrame, table: str, is_token) -> DataFrame:
    """Per column: rows, real NULLs, text cells holding a missing-value token, and their sum.

    ``is_token`` maps a Column to a boolean Column; non-text columns count zero tokens.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}"))
        aggs.append(F.count(F.when(is_token(F.col(c)), F.lit(1))).alias(f"_t{i}") if c in text
                    else F.lit(0).cast("long").alias(f"_t{i}"))
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"), F.col(f"_t{i}").alias("tokens"))
        for i, c in enumerate(df.columns)
    ])
    return (
        df.agg(*aggs)
        .select(F.col("_rows").alias("rows"), F.inline(per_column))
        .select(F.lit(table).alias("table"), "column", "rows", "nulls", "tokens",
                (F.col("nulls") + F.col("tokens")).alias("missing"))
    )


def duplicate_summary(df: DataFrame, table: str) -> DataFrame:
    """(table, rows, distinct_rows, surplus): copies of whole rows beyond the first.

    Grouping on every column compares NULL equal to NULL; partial aggregation collapses
    copies within each task before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(table).alias("table"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("surplus"))


def surplus_copies(df: DataFrame) -> DataFrame:
    """One row, ``surplus``: rows minus distinct rows (three equal rows count two)."""
    return duplicate_summary(df, "").select("surplus")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, rows) for each distinct value of each listed column, NULL included.

    All columns are counted in one aggregation: each row expands to one (column, value)
    pair per listed column, and partial aggregation folds them before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _edges(lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    lo_w = F.when(lo == hi, lo - F.lit(0.5)).otherwise(lo)
    hi_w = F.when(lo == hi, hi + F.lit(0.5)).otherwise(hi)
    return lo_w, (hi_w - lo_w) / F.lit(float(bins))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms of numeric columns: (column, bin, lower, upper, count).

    Per column, lo and hi are its minimum and maximum over non-null values (widened by 0.5
    each way when equal); edge i is ``lo + i * ((hi - lo) / bins)``; a value's bin is the
    number of interior edges that are <= it, so bins are half-open except the last.  Empty
    bins are included; a column without values has no rows.

    Two passes: one aggregate for the bounds (a single row), then one grouped count of
    (column, bin) with the bounds joined in as a one-row broadcast, so no value is ever
    collected.
    """
    bounds = df.agg(*[
        expr for i, c in enumerate(columns)
        for expr in (F.min(c).cast("double").alias(f"_lo{i}"), F.max(c).cast("double").alias(f"_hi{i}"))
    ])
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("_i"),
                 F.col(f"_lo{i}").alias("lo"), F.col(f"_hi{i}").alias("hi"))
        for i, c in enumerate(columns)
    ])
    limits = (
        bounds.select(F.inline(per_column))
        .filter(F.col("lo").isNotNull())
        .select("column", "_i", *[e.alias(n) for e, n in zip(_edges(F.col("lo"), F.col("hi"), bins), ("lo", "width"))])
    )
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns
    ]))).filter(F.col("x").isNotNull())
    joined = values.join(F.broadcast(limits), "column")
    bin_of = sum(
        (F.when(F.col("lo") + F.lit(i) * F.col("width") <= F.col("x"), F.lit(1)).otherwise(F.lit(0))
         for i in range(1, bins)),
        F.lit(0),
    )
    counts = joined.groupBy("column", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = limits.select("column", "_i", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, ["column", "bin"], "left")
        .select(
            "column",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "_i",
        )
        .drop("_i")
    )


def text_histogram(df: DataFrame, column: str) -> DataFrame:
    """Histogram of a text column: (value, rows) per distinct value, NULL included."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).withColumnRenamed(column, "value")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Histogram of any column: equal-width bins for a numeric column (bin, lower, upper,
    count), value counts for any other (value, rows)."""
    if isinstance(df.schema[column].dataType, NumericType):
        return histograms(df, [column], bins).drop("column")
    return text_histogram(df, column)


def box_stats(df: DataFrame, value: str, by: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers of ``value`` per ``by`` group, NULL values ignored.

    Quartiles use linear interpolation between order statistics (position p*(n-1)).
    Whiskers are the most extreme values within ``whisker`` IQRs of the quartiles, and
    ``outliers`` counts values outside the whiskers.

    Order statistics are found by exact ranks over ranges of values (:func:`running_totals`), so a group
    may have any number of rows and of distinct values.
    """
    present = df.select(F.col(by).alias("_by"), F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    ranked = running_totals(present, ["_by"], "_x", {"_rows": F.count(F.lit(1))}).checkpoint()
    x, first, n = F.col("_x"), F.col("_rows_below"), F.col("_rows_all")

    def at(place: Column) -> Column:
        return F.max(F.when((first <= place) & (place < first + F.col("_rows")), x))

    places = {name: (n - 1) * F.lit(p) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    found = ranked.groupBy("_by", n.alias("n")).agg(*(
        c for name, place in places.items() for c in (
            at(F.floor(place)).alias(f"_lo_{name}"), at(F.ceil(place)).alias(f"_hi_{name}"), F.max(place - F.floor(place)).alias(f"_part_{name}"))))
    between = lambda q: (F.col(f"_lo_{q}") * (1 - F.col(f"_part_{q}")) + F.col(f"_hi_{q}") * F.col(f"_part_{q}")).alias(q)
    quartiles = found.select(F.col("_by").alias(by), "n", *map(between, places))
    reach = F.lit(whisker) * (F.col("q3") - F.col("q1"))
    inside = (x >= F.col("q1") - reach) & (x <= F.col("q3") + reach)
    return (
        ranked.join(quartiles, F.col("_by").eqNullSafe(F.col(by)))
        .groupBy(by, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, x)).alias("whisker_low"),
            F.max(F.when(inside, x)).alias("whisker_high"),
            F.coalesce(F.sum(F.when(~inside, F.col("_rows"))), F.lit(0)).alias("outliers"),
        )
    )
