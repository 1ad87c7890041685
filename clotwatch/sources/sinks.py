"""Writing results: the shared work folder, stage materialization and report output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _shared_base(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir``, else the context's checkpoint directory, else None."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    try:
        return spark.sparkContext.getCheckpointDir() or None
    except Exception:
        return None


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); it must be reachable by every executor, so a
    machine-local temporary folder is never used.
    """
    base = _shared_base(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return f"{base.rstrip('/')}/clotwatch/{name}/{uuid.uuid4().hex}"


def reuse_stage(df: DataFrame, name: str) -> DataFrame:
    """Compute a small stage once for the several places that read it.

    With a shared folder the stage is written to a fresh path there and read
    back: computed once, lineage cut, and never confused with an earlier run
    over changed sources. Without one it is cached for the session, and a lost
    block is recomputed from its lineage.
    """
    spark = df.sparkSession
    if _shared_base(spark):
        return materialize_stage(df, shared_dir(spark, name))
    return df.persist()


def materialize_stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back, cutting its lineage.

    A lost executor then recomputes from the written files, not from the sources.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


#: A header, and quotes doubled inside quoted values, as spreadsheets read them.
CSV_OPTIONS = {"header": True, "escape": '"'}


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result set as Parquet or CSV (with a header)."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
