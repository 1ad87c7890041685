"""Integer date keys (yyyyMMdd), calendar-month offsets and their decoding.

Facts carry dates as int keys in which -1, -2 and -3 are sentinels and a few
values are not calendar dates at all. Predicates compare the raw int keys, so
they reach the Parquet scan as pushed filters; keys are decoded to dates only
for output.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys at or below this value are sentinels or placeholders, never real dates.
REAL_KEY_FLOOR = 19000101


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_months(d: date, months: int) -> date:
    """Calendar-month offset with month-end clamping (May 31 - 3 months = Feb 28/29)."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def key_of(d: date) -> int:
    """The yyyyMMdd int key of a Python date."""
    return d.year * 10000 + d.month * 100 + d.day


def encode_date_key(c) -> Column:
    """Date column to its yyyyMMdd int key."""
    c = _c(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def decode_date_key(c) -> Column:
    """Int key to date; NULL unless it has eight digits and names a real date."""
    c = _c(c)
    return F.when(
        (c >= 10000101) & (c <= 99991231),
        F.try_to_date(c.cast("string"), "yyyyMMdd"),
    )


def is_real_key(c) -> Column:
    """True for keys above the sentinel floor (an integer test only)."""
    return _c(c) > REAL_KEY_FLOOR


def is_open_end(c) -> Column:
    """An end key that leaves the interval open: NULL or below the floor."""
    c = _c(c)
    return c.isNull() | (c < REAL_KEY_FLOOR)


def key_window(as_of: date, months_before: int | None, months_after: int | None):
    """Keys of as_of shifted back and forward by whole calendar months."""
    lo = key_of(shift_months(as_of, -months_before)) if months_before is not None else None
    hi = key_of(shift_months(as_of, months_after)) if months_after is not None else None
    return lo, hi


def midnight(c) -> Column:
    """A date column as a timestamp without zone at 00:00."""
    return _c(c).cast("timestamp_ntz")
