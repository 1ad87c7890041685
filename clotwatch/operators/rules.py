"""Rules held as data: first-match classification, flags, recodes, code lists."""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify_first_match(rules: Sequence[tuple[str, Column]]) -> Column:
    """Label of the first rule whose predicate holds, else NULL."""
    expr = None
    for label, pred in rules:
        expr = F.when(pred, F.lit(label)) if expr is None else expr.when(pred, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def flag(pred: Column) -> Column:
    """0/1 flag; an unknown (NULL) predicate becomes 0."""
    return F.when(pred, 1).otherwise(0)


def flag_rows(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Add one independent 0/1 column per predicate."""
    return df.withColumns({name: flag(p) for name, p in predicates.items()})


def starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def contains_any(c: Column, parts: Iterable[str]) -> Column:
    cond = F.lit(False)
    for p in parts:
        cond = cond | c.contains(p)
    return cond


def match_codes(
    c: Column,
    exact: Iterable[str] = (),
    prefixes: Iterable[str] = (),
    exclude_exact: Iterable[str] = (),
    exclude_prefixes: Iterable[str] = (),
) -> Column:
    """Code in an exact list or under a prefix, and not excluded."""
    exact = list(exact)
    inc = starts_with_any(c, prefixes)
    if exact:
        inc = inc | c.isin(exact)
    exc = starts_with_any(c, exclude_prefixes)
    exclude_exact = list(exclude_exact)
    if exclude_exact:
        exc = exc | c.isin(exclude_exact)
    return inc & ~exc
