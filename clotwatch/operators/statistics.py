"""Statistics of how well a score foretells an outcome, from counts per score value."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def concordance(df: DataFrame, keys: Sequence[str], score: str, outcome: str, weight: str | None = None) -> DataFrame:
    """How often a row with the outcome has a higher score than one without, ties counting half.

    ``outcome`` is 0 or 1; rows with a NULL score or outcome are left out. Equals
    the comparison of all such pairs, but needs only the counts per distinct
    score: every row with the outcome beats those without it below its score.
    ``weight`` names a column that says how many rows each row stands for.
    Returns the keys, n_with, n_without and concordance (NULL without pairs).
    The running sum goes over a group's distinct score values, so it suits
    scorecards and rounded risks.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(outcome).isNotNull())
    each = F.col(weight) if weight else F.lit(1)
    counts = rows.groupBy(*keys, score).agg(*[
        F.sum(F.when(F.col(outcome) == value, each).otherwise(0)).alias(name) for value, name in ((1, "_with"), (0, "_without"))
    ])
    lower = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("_without").over(lower), F.lit(0)) + F.col("_without") / 2
    ranked = counts.withColumn("_won", F.col("_with") * beaten)
    return ranked.groupBy(*keys).agg(
        F.sum("_with").alias("n_with"), F.sum("_without").alias("n_without"),
        F.try_divide(F.sum("_won"), F.sum("_with").cast("double") * F.sum("_without")).alias("concordance"),
    )


def incidence(df: DataFrame, keys: Sequence[str], days: str, outcome: str) -> DataFrame:
    """Share of each group with the outcome by each day, allowing for rows observed for a shorter time (Kaplan-Meier).

    ``days`` is how long a row was observed, up to its outcome if it has one.
    One row per group and day 0 or day with an outcome: at_risk (rows still
    observed), events and incidence. Only counts per group and day are sorted.
    """
    observed = df.groupBy(*keys, F.col(days).alias("day")).agg(F.count("*").alias("_left"), F.count_if(F.col(outcome) == 1).alias("events"))
    start = df.select(*keys).distinct().select(*keys, F.lit(0).alias("day"), F.lit(0).cast("long").alias("_left"), F.lit(0).cast("long").alias("events"))
    counts = observed.unionByName(start).groupBy(*keys, "day").agg(F.sum("_left").alias("_left"), F.sum("events").alias("events"))
    later = Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # A day on which all that are left have the outcome brings the share to 1.
    left = F.col("at_risk") - F.col("events")
    rows = counts.withColumn("at_risk", F.sum("_left").over(later)).withColumns({
        "_all": F.max(left == 0).over(so_far), "_log": F.sum(F.when(left > 0, F.log(left / F.col("at_risk")))).over(so_far)
    })
    share = F.when(F.col("_all"), 1.0).otherwise(1 - F.exp(F.coalesce("_log", F.lit(0.0))))
    return rows.where("events > 0 or day = 0").select(*keys, "day", "at_risk", "events", share.alias("incidence"))
