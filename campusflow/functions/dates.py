"""Date and time helpers.

``as_of`` is always an explicit argument, never the wall clock, so reruns and
replays of a job see the same time. Shifting it in Python keeps every window
bound a literal that Spark can push into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def shift_months(value, months: int) -> dt.datetime:
    """Calendar-month shift that keeps the time of day and clamps the day."""
    ts = as_timestamp(value)
    index = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(index, 12)
    day = min(ts.day, calendar.monthrange(year, month + 1)[1])
    return ts.replace(year=year, month=month + 1, day=day)


def shift_days(value, days: int) -> dt.datetime:
    return as_timestamp(value) + dt.timedelta(days=days)


def ts_lit(value) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def date_shift(col, unit: str, n) -> Column:
    """Add days or months to a timestamp column, keeping the time of day."""
    amount = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add(unit.upper(), amount, col)


def filename_date(name) -> Column:
    """The yyyyMMdd date in the 8 characters before a 4-character extension."""
    name = F.col(name) if isinstance(name, str) else name
    piece = F.substring(name, -12, 8)
    return F.when((F.length(name) >= 12) & piece.rlike("^[0-9]{8}$"),
                  F.try_to_date(piece, "yyyyMMdd"))


def stamp_filename(name, day_text: str) -> Column:
    """Insert ``_yyyyMMdd`` before the extension unless the name already ends in that date."""
    name = F.col(name) if isinstance(name, str) else name
    base = F.substring(name, F.lit(1), F.length(name) - 4)
    ext = F.substring(name, -4, 4)
    return F.when(F.substring(name, -12, 8) == F.lit(day_text), name).otherwise(
        F.concat(base, F.lit("_" + day_text), ext))
