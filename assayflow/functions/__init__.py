"""Column-level functions: missing-value tokens, measure and date parsing, headers."""

from assayflow.functions.headers import clean_column_name, normalize_columns
from assayflow.functions.missing import MISSING_TOKENS, is_missing_token, null_if_token, null_tokens
from assayflow.functions.parsing import (
    DECIMAL_PATTERN,
    UNKNOWN_STATUS,
    VALID_STATUSES,
    hours_between,
    is_decimal_text,
    lab_of,
    parse_decimal,
    parse_run_date,
    repair_status,
    run_month,
    strip_space,
)

__all__ = [
    "DECIMAL_PATTERN",
    "MISSING_TOKENS",
    "UNKNOWN_STATUS",
    "VALID_STATUSES",
    "clean_column_name",
    "hours_between",
    "is_decimal_text",
    "is_missing_token",
    "lab_of",
    "normalize_columns",
    "null_if_token",
    "null_tokens",
    "parse_decimal",
    "parse_run_date",
    "repair_status",
    "run_month",
    "strip_space",
]
