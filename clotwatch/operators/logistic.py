"""Logistic regression over counted patterns: chances of a yes-or-no outcome from a few small predictors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many rows it takes to outweigh the assumption that a predictor has no effect.
PULL = 10.0


def log_odds(counts: DataFrame, predictors: Sequence[str], outcome: str, weight: str) -> Column:
    """The outcome's log-odds as an expression of the predictors, learned from weighted rows.

    ``outcome`` is 0 or 1, and ``weight`` says how many rows a row stands for.
    One more row without any predictor counts half for each outcome. It keeps
    chances off 0 and 1 where only one outcome was seen, and gives a half where
    nothing was.
    """
    columns = [*[F.col(c).cast("double").alias(c) for c in predictors], F.col(outcome).cast("double").alias("outcome"),
               F.col(weight).cast("double").alias("weight")]
    unknown = counts.sparkSession.range(0, 2, 1, 1).select(
        *[F.lit(0.0).alias(c) for c in predictors], F.col("id").cast("double").alias("outcome"), F.lit(0.5).alias("weight")
    )
    rows = counts.select(*columns).unionByName(unknown)
    n_rows = rows.agg(F.sum("weight")).first()[0]
    learner = LogisticRegression(labelCol="outcome", weightCol="weight", regParam=PULL / n_rows)
    model = learner.fit(VectorAssembler(inputCols=list(predictors), outputCol="features").transform(rows))
    terms = [F.lit(float(c)) * F.col(p) for c, p in zip(model.coefficients, predictors, strict=True)]
    return reduce(Column.__add__, terms, F.lit(float(model.intercept)))


def chance(odds: Column) -> Column:
    """The probability that belongs to log-odds."""
    return 1 / (1 + F.exp(-odds))
