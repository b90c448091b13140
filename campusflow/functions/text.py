"""Text and code column functions.

Codes and emails in the source systems compare without regard to case or
trailing spaces, while output values keep their stored form. These helpers
build the normalised comparison keys and the string operations the extracts
need, all as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def code_key(col) -> Column:
    """Comparison key for codes: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_c(col)))


def email_key(col) -> Column:
    """Comparison key for emails: trimmed, lower case; blank becomes NULL."""
    k = F.lower(F.trim(_c(col)))
    return F.when(k != "", k)


def concat_skip_null(*cols) -> Column:
    """``CONCAT``: NULL parts count as empty text."""
    return F.concat_ws("", *[_c(c) for c in cols])


def is_numeric(col) -> Column:
    """Whether the trimmed text is a plain number; NULL counts as not numeric."""
    return F.coalesce(F.trim(_c(col)).rlike(NUMBER_PATTERN), F.lit(False))


def collapse_spaces(col) -> Column:
    """Trim and turn every run of whitespace into one space."""
    return F.regexp_replace(F.trim(_c(col)), r"\s+", " ")
