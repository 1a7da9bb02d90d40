"""Parsing of the raw text measures, run dates and statuses of the run-result exports.

Every function returns a Spark ``Column`` built from built-in expressions, so parsing
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a measure before parsing: ASCII white space, every Unicode
# space separator, the information separators U+001C..U+001F and NEXT LINE (U+0085).
_SPACE_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_STRIP_PATTERN = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.  NaN, infinities, hex floats, thousands separators and decimal commas
# are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Statuses a run may carry; anything else, null included, is repaired to UNKNOWN_STATUS.
VALID_STATUSES: tuple[str, ...] = ("Finished", "Running", "Failed")
UNKNOWN_STATUS = "Unknown"

# Accepted run-date forms as (text guard, datetime pattern).  A date-only form means
# midnight; every form is read as UTC.
RUN_DATE_FORMS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Text without surrounding white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(_col(col), _STRIP_PATTERN, "")


def is_decimal_text(col: Column | str) -> Column:
    """True where the text, stripped of surrounding white space, is a decimal number."""
    return strip_space(col).rlike(DECIMAL_PATTERN)


def parse_decimal(col: Column | str) -> Column:
    """The text parsed as a finite double after stripping white space; NULL for anything else."""
    stripped = strip_space(col)
    number = stripped.try_cast("double")
    return F.when(stripped.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_whole_number(col: Column | str) -> Column:
    """The text as a bigint if it is a whole number (``7`` or ``7.0``); NULL for anything else."""
    stripped = strip_space(col)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.substring_index(stripped, ".", 1).try_cast("bigint"))


def parse_integral(col: Column | str) -> Column:
    """The text as a bigint if it is a decimal number, whole and within 64 bits; NULL for anything else.

    Unlike :func:`parse_whole_number` this also reads exponents (``3e2``) and fractions of zeros.
    """
    stripped = strip_space(col)
    exact = F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("decimal(38,18)"))
    # Digits too small for the decimal would vanish in it.
    vanishing = stripped.rlike(r"\.[0-9]{18}0*[1-9]") | ((exact == 0) & (stripped.try_cast("double") != 0))
    return F.when((exact == F.floor(exact)) & ~vanishing, exact.try_cast("bigint"))


def parse_run_date(col: Column | str) -> Column:
    """The run date as a UTC timestamp, or NULL for text in no accepted form.

    Impossible calendar dates (``2023-02-30``) give NULL; the forms are matched strictly,
    so padded text or single-digit fields are not read.
    """
    c = _col(col)
    parsed = [
        F.when(c.rlike(guard), F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(pattern + " Z")))
        for guard, pattern in RUN_DATE_FORMS
    ]
    return F.coalesce(*parsed)


def run_day(col: Column | str) -> Column:
    """Calendar day of the run (UTC), NULL where the run date does not parse."""
    return F.to_date(F.to_utc_timestamp(parse_run_date(col), F.current_timezone()))


def run_month(col: Column | str) -> Column:
    """First day of the run's month as a date, NULL where the run date does not parse."""
    return F.to_date(F.date_trunc("month", F.to_utc_timestamp(parse_run_date(col), F.current_timezone())))


def repair_status(col: Column | str) -> Column:
    """The status if exactly one of VALID_STATUSES, else ``Unknown`` (null included)."""
    c = _col(col)
    return F.when(c.isin(list(VALID_STATUSES)), c).otherwise(F.lit(UNKNOWN_STATUS))


def lab_of(source_file: Column | str) -> Column:
    """The lab part of a delivered file path: the text before its first '/'."""
    return F.substring_index(_col(source_file), "/", 1)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in hours, as a double (negative when reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)
