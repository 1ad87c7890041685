"""Temporal predicates and joins over yyyyMMdd keys and timestamps.

Two forms of every window:

* a literal anchor (one run date for every entity) turns the window into a
  plain filter with int literals, which Parquet receives as pushed filters;
* a per-row anchor on a spine DataFrame becomes an equi-join on the entity
  with a range residual, so Spark plans a sort-merge (or broadcast hash)
  join and never a nested loop.
"""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clotwatch.functions.dates import REAL_KEY_FLOOR, is_open_end, key_of


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _v(v):
    """A bound: a date becomes its int key, an int a literal, a name a column."""
    if isinstance(v, date):
        return F.lit(key_of(v))
    if isinstance(v, int):
        return F.lit(v)
    return _c(v)


def in_window(key, lo=None, hi=None, *, lo_closed: bool = True, hi_closed: bool = True) -> Column:
    """key within [lo, hi] (each end closed, open or absent)."""
    key = _c(key)
    cond = F.lit(True)
    if lo is not None:
        lo = _v(lo)
        cond = cond & ((key >= lo) if lo_closed else (key > lo))
    if hi is not None:
        hi = _v(hi)
        cond = cond & ((key <= hi) if hi_closed else (key < hi))
    return cond


def still_open_on(end_key, at) -> Column:
    """An end key that is open (NULL or sentinel) or not before ``at``."""
    return is_open_end(end_key) | (_c(end_key) >= _v(at))


def active_on(start_keys: Sequence, end_keys: Sequence, at) -> Column:
    """In force on ``at``: any start reached and no end passed."""
    started = None
    for s in start_keys:
        t = _c(s) <= _v(at)
        started = t if started is None else (started | t)
    cond = started
    for e in end_keys:
        cond = cond & still_open_on(e, at)
    return cond


def window_join(
    spine: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    key: str,
    lo: str | None = None,
    hi: str | None = None,
    *,
    lo_closed: bool = True,
    hi_closed: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Range join: each spine row with its entity's events between per-row bounds.

    ``lo`` and ``hi`` name spine columns. The entity equality stays outside
    the range residual, so the join is an equi-join on ``on``.
    """
    s = spine.alias("s")
    e = events.alias("e")
    cond = [F.col(f"s.{k}") == F.col(f"e.{k}") for k in on]
    rng = in_window(
        F.col(f"e.{key}"),
        F.col(f"s.{lo}") if lo else None,
        F.col(f"s.{hi}") if hi else None,
        lo_closed=lo_closed,
        hi_closed=hi_closed,
    )
    joined = s.join(e, [*cond, rng], how)
    ecols = [F.col(f"e.{c}") for c in events.columns if c not in on]
    return joined.select(*[F.col(f"s.{c}") for c in spine.columns], *ecols)


def fallback_time_window(ts, key, lo_ts, hi_ts, lo_key, hi_key) -> Column:
    """Timestamp window when the timestamp is present, else the date-key window."""
    ts = _c(ts)
    return F.when(ts.isNotNull(), (ts >= lo_ts) & (ts <= hi_ts)).otherwise(
        (_c(key) >= _v(lo_key)) & (_c(key) <= _v(hi_key))
    )


def point_in_time(dim: DataFrame, at, start: str, end: str) -> DataFrame:
    """Dimension versions valid on ``at``: start <= at and end NULL or >= at."""
    at = F.lit(at) if not isinstance(at, Column) else at
    return dim.where((F.col(start) <= at) & (F.col(end).isNull() | (F.col(end) >= at)))


def joined_periods(df: DataFrame, keys: Sequence[str], first: str, last: str, *aggregates: Column) -> DataFrame:
    """Unite a group's periods that share a day or follow on the next day.

    ``first`` and ``last`` are the periods' first and last days, both included;
    a NULL last day is open. Returns the keys, the united first and last day and
    the aggregates over the periods in each.

    A period begins a new run when every earlier one, by first day, ended more
    than a day before it, which the running latest last day tells.
    """
    order = Window.partitionBy(*keys).orderBy(first)
    open_end = F.to_date(F.lit("9999-12-31"))
    latest = F.max(F.coalesce(last, open_end)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col(first) > F.date_add(latest, 1), 1).otherwise(0)
    runs = df.withColumn("_begins", begins)
    runs = runs.withColumn("_run", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.max(F.coalesce(last, open_end))
    return runs.groupBy(*keys, "_run").agg(
        F.min(first).alias(first), F.nullif(end, open_end).alias(last), *aggregates
    ).drop("_run")


def real_key(key) -> Column:
    return _c(key) > REAL_KEY_FLOOR
