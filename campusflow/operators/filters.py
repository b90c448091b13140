"""Row filters: time windows, parameter tests and key checks.

Window bounds are computed from ``as_of`` in Python, so each comparison is
column-versus-literal and reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.dates import shift_days, shift_months, ts_lit
from campusflow.functions.text import code_key


def active_window(df: DataFrame, begin: str, end: str, as_of, lead_days: int, lag_days: int) -> DataFrame:
    """Rows whose [begin, end] overlaps [as_of - lag, as_of + lead]; NULL dates fail."""
    return df.filter((F.col(begin) <= ts_lit(shift_days(as_of, lead_days)))
                     & (F.col(end) >= ts_lit(shift_days(as_of, -lag_days))))


def contains_instant(df: DataFrame, begin: str, end: str, as_of) -> DataFrame:
    """Rows whose closed interval [begin, end] contains ``as_of``."""
    t = ts_lit(as_of)
    return df.filter((F.col(begin) <= t) & (F.col(end) >= t))


def trailing_period(df: DataFrame, ts: str, as_of, months: int = 1) -> DataFrame:
    """Half-open ``[as_of - months calendar months, as_of)``."""
    return df.filter((F.col(ts) >= ts_lit(shift_months(as_of, -months))) & (F.col(ts) < ts_lit(as_of)))


def before_period(df: DataFrame, ts: str, as_of, months: int = 1) -> DataFrame:
    """Rows older than the trailing period."""
    return df.filter(F.col(ts) < ts_lit(shift_months(as_of, -months)))


def code_in(col: str, codes) -> Column:
    """Code membership ignoring case and trailing spaces; NULL is not a member."""
    return code_key(col).isin(*[c.upper() for c in codes])
