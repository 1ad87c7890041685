"""Keyed upsert of re-delivered rows into a clean target table.

Rows that share a key are copies of one delivery, so an upsert inserts the
keys the target lacks and leaves existing keys as they are. Running it again
over the same input, or over input already merged, changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_new_keys(spark: SparkSession, source: DataFrame, target: str, key: str) -> DataFrame:
    """Append to ``target`` one row for each key of ``source`` that it does not hold yet.

    The source is reduced to one row per key first. New keys are found with
    an anti-join against the target's key column only, and appended as new
    files, so existing files are never rewritten. Returns the target table.
    """
    one_per_key = source.dropDuplicates([key])
    existing = read_if_exists(spark, target, source.schema)
    new_rows = one_per_key if existing is None else one_per_key.join(existing.select(key), key, "left_anti")
    new_rows.write.mode("append").parquet(target)
    return spark.read.schema(source.schema).parquet(target)
