"""Missing-value tokens: the literal texts that CSV exports use for "no value".

Exports from the labs and registries write missing cells in many spellings.  They are
turned into SQL NULL on the way in so that every later rule (null checks, joins,
counts) sees one notion of missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Texts read as missing, compared exactly and case-sensitively: the empty string and the
# default NA spellings of the common CSV readers.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_token(col: Column | str) -> Column:
    """True where a non-null text cell holds one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(MISSING_TOKENS))


def null_if_token(col: Column | str) -> Column:
    """The cell, or NULL where it holds a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~is_missing_token(c), c)


def null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens by NULL in the text columns of ``df``.

    Only string columns are touched (or the given subset of them); other text is kept
    byte for byte, surrounding spaces and case included.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = text_cols if columns is None else text_cols.intersection(columns)
    return df.select(
        *[null_if_token(F.col(name)).alias(name) if name in targets else F.col(name) for name in df.columns]
    )
