"""Helpers for joins and groups that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clotwatch.sources.sinks import materialize_stage, shared_dir

#: A null id sorts after every other id.
LAST_ID = 2**63 - 1


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back."""
    return materialize_stage(df, shared_dir(df.sparkSession, name))


def id_rank(column: str = "doc_id") -> Column:
    """The id as a sort key without nulls: rows without an id come last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def join_spread(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], by: str, how: str = "inner", parts: int = 16
) -> DataFrame:
    """Join many rows to one row per key, dealing each key's rows over ``parts`` join keys.

    ``groups`` holds a key once and is repeated ``parts`` times; ``by`` is a
    column of ``rows`` that differs within a key. No key's rows meet in one task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str = "place") -> DataFrame:
    """Number each group's rows from 0 by ``order``, nulls first, without bringing a group into one task.

    Rows are sorted into ranges; a row's number is its place in its range plus
    the group's rows in earlier ranges, one count per group and range. The
    group column holds no nulls.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.asc_nulls_first(c) for c in (group, *order)]
    rows = rows.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
    rows = written(rows.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "numbered")
    counts = rows.groupBy(group, "_range").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(group, "_range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"))
    placed = rows.join(shifts, [group, "_range"]).withColumn(name, F.col("_at") + F.col("_shift"))
    return placed.drop("_range", "_at", "_shift")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (a, b), two longs: each node and the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the number of nodes; no component is
    ever gathered in one task. Each round is written to the shared folder.
    """
    tree = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "edges"
    )
    seen = _summary(tree)
    while True:
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (
            join_spread(both, lowest, ["a"], "b").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b").distinct()
        )
        large = written(large, "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = join_spread(large, lowest, ["a"], "b").filter("b > low").select(
            F.col("b").alias("a"), F.col("low").alias("b")
        )
        tree = written(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "edges")
        before, seen = seen, _summary(tree)
        if seen == before:
            break
    nodes = tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(tree.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _summary(tree: DataFrame) -> tuple:
    """Count and checksum of a table of edges, to see whether a round changed it."""
    mark = F.pmod(F.xxhash64("a", "b"), F.lit(2**40))
    return tuple(tree.agg(F.count("*"), F.sum(mark)).first())
