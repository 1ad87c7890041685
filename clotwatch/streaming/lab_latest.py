"""Latest lab result per (patient, lab component), maintained from a stream of deliveries.

The stream reads Parquet files of lab results as they arrive. Each micro-batch
is reduced to its best row per key (latest collection time, NULL lowest, then
greatest result key) and appended to the table; readers pick the best of what
the batches left. So a batch costs what it holds, not what the table holds, a
late-filed older row never replaces a newer one, and a batch replayed after a
failure, or a stream begun anew over old files, changes no result. The
checkpoint records which files were processed, so a restart resumes there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clotwatch.functions.dates import decode_date_key
from clotwatch.operators.aggregate import top_one_per_group
from clotwatch.streaming.deliveries import take_in

KEY = ["patient_durable_key", "lab_component_key"]
VALUE_COLUMNS = ["lab_result_key", "collection_instant", "prioritized_date_key", "numeric_value"]


def best_per_key(rows: DataFrame) -> DataFrame:
    """Best row per (patient, component): latest instant (NULL lowest), then greatest result key."""
    return top_one_per_group(
        rows, KEY, [F.col("collection_instant"), F.col("lab_result_key")], VALUE_COLUMNS
    )


def add_batch(batch: DataFrame, table: str) -> None:
    """Append the best live row per key of one micro-batch."""
    best_per_key(batch.where(F.col("count") == 1)).write.mode("append").parquet(table)


def latest_results(spark: SparkSession, table: str) -> DataFrame:
    """The latest result per key, with its decoded collection date."""
    return best_per_key(spark.read.parquet(table)).select(
        *KEY,
        "lab_result_key",
        "collection_instant",
        decode_date_key("prioritized_date_key").alias("collection_date"),
        "numeric_value",
    )


def compact(spark: SparkSession, table: str, into: str) -> None:
    """Write the table with one row per key to a new folder, where a stopped stream can go on.

    Worth running when many batches have left much older results behind.
    """
    best_per_key(spark.read.parquet(table)).write.mode("errorifexists").parquet(into)


def run_lab_latest_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Process every lab file now in ``source``, a Parquet file or a folder of them, and return the latest results.

    Uses an available-now trigger; scheduling the call (or switching to a
    processing-time trigger) keeps the table current as files arrive.
    """
    query = take_in(spark, source, "lab_results", checkpoint, lambda batch, _: add_batch(batch, table), max_files_per_trigger)
    query.awaitTermination()
    return latest_results(spark, table)
