"""Group-wise summaries: top-1 per group, conditional aggregates, name lists.

Every operator here is an aggregate, never a window, so Spark combines rows
map-side before the shuffle. A key that holds a third of all rows is then
reduced to one partial row per map task instead of landing in a single task.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    *,
    largest: bool = True,
) -> DataFrame:
    """Best row per group: the row whose ``order`` tuple is greatest (or least).

    ``order`` is compared left to right with NULL lowest, like a struct.
    Callers flip a numeric key's direction by negating it. Include a unique
    key in ``order`` when ties must resolve deterministically.
    """
    ordering = F.struct(*[_c(o).alias(f"o{i}") for i, o in enumerate(order)])
    value = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by(value, ordering) if largest else F.min_by(value, ordering)
    return df.groupBy(*keys).agg(pick.alias("_top")).select(*keys, "_top.*")


def any_flag(pred: Column) -> Column:
    """1 if any row of the group satisfies pred, else 0 (NULL counts as false)."""
    return F.max(F.when(pred, 1).otherwise(0))


def first_date(value: Column, pred: Column | None = None) -> Column:
    """Earliest value among qualifying rows."""
    return F.min(value if pred is None else F.when(pred, value))


def last_date(value: Column, pred: Column | None = None) -> Column:
    """Latest value among qualifying rows."""
    return F.max(value if pred is None else F.when(pred, value))


def count_by_flag(pred: Column) -> Column:
    """Number of qualifying rows (bag semantics)."""
    return F.count_if(F.coalesce(pred, F.lit(False))).cast("long")


def ordered_name_list(name: Column, pred: Column | None = None) -> Column:
    """Sorted (binary order), distinct, comma-joined names; NULL if there are none.

    NULL and empty names are skipped.
    """
    keep = (name.isNotNull()) & (name != "")
    if pred is not None:
        keep = keep & pred
    joined = F.array_join(F.array_sort(F.collect_set(F.when(keep, name))), ",")
    return F.when(joined != "", joined)


def pivot_latest(
    df: DataFrame,
    keys: Sequence[str],
    kind: str,
    kinds: Iterable[str],
    values: dict[str, str],
) -> DataFrame:
    """Long to wide: one column per (kind, value) taken from the kind's single row.

    ``values`` maps an output suffix to the source column. Expects at most one
    row per (keys, kind), such as the output of ``top_one_per_group``.
    """
    aggs = []
    for k in kinds:
        for suffix, src in values.items():
            aggs.append(F.max(F.when(F.col(kind) == k, F.col(src))).alias(f"{k}{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def modal_value(
    df: DataFrame, keys: Sequence[str], value: str, time: str
) -> DataFrame:
    """Most frequent value per group; ties to the earliest time, then the least value.

    Returns keys, value, n_rows and the value's first time. Two aggregates,
    both combined map-side.
    """
    counted = df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(time).alias("first_time")
    )
    return top_one_per_group(
        counted,
        keys,
        [-F.col("n_rows"), F.col("first_time"), F.col(value)],
        [value, "n_rows", "first_time"],
        largest=False,
    )


def nearest_dates(at, value: Column, pred: Column) -> tuple[Column, Column]:
    """Last value on or before ``at`` and first value after it, among qualifying rows."""
    at = F.lit(at) if not isinstance(at, Column) else at
    return (
        F.max(F.when(pred & (value <= at), value)),
        F.min(F.when(pred & (value > at), value)),
    )


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None, count_col: str | None = None) -> DataFrame:
    """Distinct rows (NULL equals NULL), optionally with how many copies each stands for."""
    cols = list(cols or df.columns)
    if count_col is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
