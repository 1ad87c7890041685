"""Additive scorecards in which 99 marks a missing input."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = 99


def threshold_points(value: Column, hit: Column, points: int = 1) -> Column:
    """``points`` when hit holds, 0 otherwise, 99 when the value is NULL."""
    return F.when(value.isNull(), F.lit(MISSING)).when(hit, F.lit(points)).otherwise(F.lit(0))


def category_points(value: Column, tiers: Sequence[tuple[int, Sequence[str]]]) -> Column:
    """Points of the first tier whose list holds the value, 0 otherwise, 99 when NULL."""
    expr = F.when(value.isNull(), F.lit(MISSING))
    for pts, members in tiers:
        expr = expr.when(value.isin(list(members)), F.lit(pts))
    return expr.otherwise(F.lit(0))


def total(components: Sequence[Column]) -> Column:
    """Sum of the components, a 99 adding 0."""
    out = F.lit(0)
    for c in components:
        out = out + F.when(c == MISSING, 0).otherwise(c)
    return out.cast("int")


def missing_count(components: Sequence[Column]) -> Column:
    """How many components are 99."""
    out = F.lit(0)
    for c in components:
        out = out + F.when(c == MISSING, 1).otherwise(0)
    return out.cast("int")
