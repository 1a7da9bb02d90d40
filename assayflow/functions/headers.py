"""Header normalization: snake-case column names for CSV exports.

Headers of the exports carry spacing, capitals and unit hints in parentheses
(``Sample Quality (0-1)``).  Renaming happens on the DataFrame's metadata on the Spark
driver, not on the data, so it costs no job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_WORD = re.compile(r"[^\W_]+")


def clean_column_name(name: str) -> str:
    """The name's words in lower case, joined by ``_``; remarks in parentheses are left out.

    >>> clean_column_name(" Sample Quality (0-1) ")
    'sample_quality'
    """
    opening = name.find("(")
    closing = name.find(")", opening)
    if 0 <= opening < closing:
        return clean_column_name(name[:opening] + name[closing + 1 :])
    return "_".join(_WORD.findall(name.lower()))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its clean name.

    Raises ``ValueError`` when two columns would get the same name or a name would be
    empty, since Spark itself would accept the clash silently.
    """
    names = [clean_column_name(c) for c in df.columns]
    empty = [raw for raw, new in zip(df.columns, names) if not new]
    if empty:
        raise ValueError(f"columns {empty!r} have no name after normalization")
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalize to {new!r}")
        seen[new] = raw
    return df.toDF(*names)
