"""Exact row numbers within groups that may be very large.

``row_number() over (partition by keys order by t desc, k desc)`` sorts each
group in one task, so a key holding a third of all rows becomes one task
holding a third of the data. ``split_row_number`` gives the same numbers
while sorting only slices of a group:

1. each row gets a bucket that respects the order (for example its time
   truncated to the hour): every row of a later bucket comes before every
   row of an earlier one;
2. rows are counted per (keys, bucket), an aggregate combined map-side;
3. a bucket's offset is the number of rows in the group's later buckets, a
   running sum over the count table, in which a group has one row per
   bucket rather than one per data row;
4. a row's number is its bucket's offset plus its position inside the
   bucket, numbered by a window partitioned by (keys, bucket).

The largest sort is then one (keys, bucket) slice.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    *,
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` by ``order`` descending (NULLs last).

    ``bucket`` must not increase along that order: a row that comes first
    never has a smaller bucket than one that comes after it, and NULL buckets
    come last.
    """
    keys = list(keys)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    counts = rows.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    later = (
        Window.partitionBy(*keys)
        .orderBy(F.col(b).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, b).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    numbered = rows.withColumn("_local", F.row_number().over(inside))
    joined = numbered.join(offsets, [*[numbered[k].eqNullSafe(offsets[k]) for k in keys],
                                     numbered[b].eqNullSafe(offsets[b])], "inner")
    out = joined.select(
        *[numbered[c] for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("int").alias(name),
    )
    return out
