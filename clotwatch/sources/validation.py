"""Source checks: typed load with counts, key uniqueness, orphans and date-key quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clotwatch.functions.dates import decode_date_key
from clotwatch.sources.reader import Sources, read_table
from clotwatch.sources.schemas import DATE_KEY_COLUMNS, DIMENSIONS, FIRST_COLUMN, TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_stats(df: DataFrame, name: str) -> DataFrame:
    """Row count, live rows, duplicated and NULL first-column keys of one table.

    One shuffle of (key, count) partials: rows are combined per key map-side.
    """
    key = FIRST_COLUMN[name]
    live = F.lit(1) if name in DIMENSIONS else F.when(F.col("count") == 1, 1).otherwise(0)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(live).alias("n_live"))
    return per_key.agg(
        F.sum("n").alias("row_count"),
        F.sum("n_live").alias("live_row_count"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("row_count", "live_row_count", "duplicate_keys", "null_keys")],
    )


def load_and_validate_sources(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Read every source with its declared schema, write each typed table once, report counts.

    The typed copy under ``target`` is what later jobs read; the counts come
    from that copy, so each source is read exactly once. A file that lacks a
    declared column or holds another type fails the job.
    """
    stats = []
    for name in TABLES:
        path = f"{target.rstrip('/')}/{name}.parquet"
        read_table(spark, location, name).write.mode("overwrite").parquet(path)
        stats.append(table_stats(read_table(spark, target, name, checked=True), name))
    return _union(stats)


UNIQUE_KEY_TABLES = ["patients", "providers", "medications", "treatment_plans", "med_orders", "lab_results",
                     "vitals", "encounters"]


def check_unique_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Key values held by more than one row, or NULL, with the number of distinct full rows.

    Rows travel as their key and a 128-bit digest of all columns (NULLs
    marked), counted per digest first, so many rows without a key spread out.
    """
    marked = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    rows = df.select(
        F.col(key).cast("long").alias("key_value"),
        F.xxhash64(*marked).alias("digest"), F.xxhash64(F.lit(1), *marked).alias("digest2"),
    )
    distinct = rows.groupBy("key_value", "digest", "digest2").agg(F.count(F.lit(1)).alias("n"))
    counts = distinct.groupBy("key_value").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return counts.where("n_rows > 1 or key_value is null").select(
        F.lit(name).alias("table_name"), "key_value", "n_rows", "n_distinct_rows"
    )


def check_unique_keys(src: Sources, cfg=None) -> DataFrame:
    return _union([check_unique_key(src.table(t), FIRST_COLUMN[t], t) for t in UNIQUE_KEY_TABLES])


PATIENT_FACTS = ["treatment_plans", "med_orders", "med_admins", "med_events", "diagnosis_events", "lab_results",
                 "vitals", "encounters", "staging"]


def _orphans(fact: DataFrame, table: str, column: str, dim_keys: DataFrame, negative_orphan: bool = False) -> DataFrame:
    """Non-null references and those without a matching row.

    References are first counted per distinct value (combined map-side), so
    the anti-join moves one row per value instead of one per fact row.
    """
    refs = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    dim = dim_keys.select(F.col(dim_keys.columns[0]).alias(column)).distinct()
    if negative_orphan:
        dim = dim.where(F.col(column) >= 0)
    matched = refs.join(dim.withColumn("matched", F.lit(True)), column, "left")
    return matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("matched").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_orphan"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_rows", "n_orphan")


def orphan_reference_check(src: Sources, cfg=None) -> DataFrame:
    """Per (table, reference column): non-null references and orphans among them."""
    patients = src.patients.select("patient_durable_key")
    meds = src.medications.select("medication_key")
    orders = src.med_orders.select("med_order_key")
    checks = [_orphans(src.table(t).select("patient_durable_key"), t, "patient_durable_key", patients)
              for t in PATIENT_FACTS]
    for t in ("med_orders", "med_events"):
        checks.append(_orphans(src.table(t).select("medication_key"), t, "medication_key", meds))
    for t in ("med_admins", "med_events"):
        checks.append(_orphans(src.table(t).select("med_order_key"), t, "med_order_key", orders, True))
    return _union(checks)


DATE_KEY_TABLES = ["med_orders", "med_admins", "med_events", "diagnosis_events", "lab_results", "vitals",
                   "encounters", "staging"]
SENTINELS = [-1, -2, -3]


def date_key_audit(src: Sources, cfg=None) -> DataFrame:
    """NULL, sentinel, invalid and valid counts per table and date-key column.

    One global aggregate per table (no shuffle); the columns are then stacked.
    """
    frames = []
    for t in DATE_KEY_TABLES:
        cols = DATE_KEY_COLUMNS[t]
        df = src.table(t).select(*cols)
        aggs = []
        for c in cols:
            k = F.col(c)
            sentinel = k.isin(SENTINELS)
            valid = decode_date_key(k).isNotNull()
            aggs += [
                F.count_if(k.isNull()).alias(f"{c}__null"),
                F.count_if(sentinel).alias(f"{c}__sentinel"),
                F.count_if(k.isNotNull() & ~sentinel & ~valid).alias(f"{c}__invalid"),
                F.count_if(valid).alias(f"{c}__valid"),
            ]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(*[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        *[F.col(f"{c}__{s}").cast("long").alias(f"n_{s}") for s in ("null", "sentinel", "invalid", "valid")],
                    )
                    for c in cols
                ])
            ).alias("r")
        ).select(F.lit(t).alias("table_name"), "r.*")
        frames.append(stacked)
    return _union(frames)


def _skew_of(df: DataFrame, table: str, top_n: int) -> DataFrame:
    """One row: how a table's rows spread over patients.

    Rows are first counted per patient (combined map-side, so the heaviest
    patient costs one partial row per task). The totals and the heaviest
    patient come from one aggregate over those counts; the top-n sum is a
    distributed top-k (each task keeps n counts) joined back on the table name.
    """
    per_patient = df.groupBy("patient_durable_key").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("patient_durable_key").isNotNull()
    totals = per_patient.agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_null_key_rows"),
        F.count_if(known).alias("n_patients"),
        F.max_by("patient_durable_key", F.when(known, F.struct("n", "patient_durable_key"))).alias(
            "heaviest_patient_key"),
        F.max(F.when(known, F.col("n"))).alias("heaviest_patient_rows"),
        F.percentile_approx(F.when(known, F.col("n")), 0.99, 10000).alias("p99_patient_rows"),
    ).withColumn("table_name", F.lit(table))
    top = (
        per_patient.where(known).orderBy(F.desc("n")).limit(top_n)
        .agg(F.sum("n").alias("top_rows")).withColumn("table_name", F.lit(table))
    )
    def share(c):
        return F.when(F.col("n_rows") > 0, F.round(F.col(c) / F.col("n_rows"), 6))

    return totals.join(top, "table_name").select(
        "table_name",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_null_key_rows").cast("long"),
        F.col("n_patients").cast("long"),
        "heaviest_patient_key",
        F.col("heaviest_patient_rows").cast("long"),
        share("heaviest_patient_rows").alias("heaviest_share"),
        F.coalesce(F.col("top_rows"), F.lit(0)).cast("long").alias("top_n_rows"),
        share("top_rows").alias("top_n_share"),
        F.col("p99_patient_rows").cast("long"),
    )


def patient_skew_profile(src: Sources, cfg=None, top_n: int = 10) -> DataFrame:
    """Per patient-keyed fact table: rows held by the heaviest patient and by the top ``top_n``.

    Counts every delivered row (copies and dead rows included), since that is
    what a shuffle on the patient key moves. Used to size shuffle partitions,
    AQE skew-join thresholds and salting before a large run.
    """
    return _union([_skew_of(src.table(t).select("patient_durable_key"), t, top_n) for t in PATIENT_FACTS])
