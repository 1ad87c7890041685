"""Visit stage: department classes, last and next visits, and hospitalization history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, key_of, key_window
from clotwatch.functions.text import norm
from clotwatch.operators.aggregate import nearest_dates
from clotwatch.operators.temporal import in_window
from clotwatch.sources.reader import Sources, live

VISIT_TYPES = ["APPOINTMENT", "INFUSION", "OFFICE VISIT"]
VISIT_STATUSES = ["COMPLETE", "POSSIBLE"]
# Minimum whole days of a stay that counts as a hospitalization.
MIN_STAY_DAYS = 3


def department_class(name: Column) -> Column:
    """infusion / hemeonc by the first matching substring rule; CONCIERGE and others are NULL."""
    up = F.upper(name)
    return (
        F.when(up.contains("CONCIERGE"), F.lit(None).cast("string"))
        .when(up.contains("INFUSION"), "infusion")
        .when(up.contains("ONC") | up.contains("HEM"), "hemeonc")
    )


def department_classification(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    depts = src.encounters.select("department_key", "department_name").distinct()
    return depts.withColumn("department_class", department_class(F.col("department_name")))


def department_visits(enc: DataFrame, cfg: ScreeningConfig) -> DataFrame:
    """Visits of the counted types, statuses and service area, with their department's class."""
    counted = enc.where(
        norm("type").isin(VISIT_TYPES)
        & norm("derived_status").isin(VISIT_STATUSES)
        & (norm("service_area_id") == cfg.service_area.strip().upper())
    )
    return counted.withColumn("dept", department_class(norm("department_name"))).where(F.col("dept").isNotNull())


def visit_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Last (on or before I) and planned (after I) infusion and heme-onc visit dates.

    Visits of the listed types and statuses in the configured service area
    with date key in [I-12m, I+3m]. A visit on I counts as last.
    """
    lo12, hi3 = key_window(cfg.as_of, 12, 3)
    enc = department_visits(live(src.encounters).where(in_window("date_key", lo12, hi3)), cfg)
    enc = enc.withColumn("d", decode_date_key("date_key"))
    d = F.col("d")
    last_inf, next_inf = nearest_dates(cfg.as_of, d, F.col("dept") == "infusion")
    last_onc, next_onc = nearest_dates(cfg.as_of, d, F.col("dept") == "hemeonc")
    return enc.groupBy("patient_durable_key").agg(
        last_inf.alias("last_infusion_date"),
        next_inf.alias("planned_infusion_date"),
        last_onc.alias("last_onc_date"),
        next_onc.alias("planned_onc_date"),
    )


def long_stay() -> Column:
    """A hospital stay of unknown length or of at least three whole days."""
    return F.col("length_of_stay_days").isNull() | (F.col("length_of_stay_days").cast("int") >= MIN_STAY_DAYS)


def hospitalization_history(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Latest admission within [I-3m, I] whose stay is unknown or at least three whole days."""
    lo3, _ = key_window(cfg.as_of, 3, None)
    enc = live(src.encounters).where(
        F.col("admission_date_key").isNotNull() & in_window("admission_date_key", lo3, key_of(cfg.as_of))
    )
    return enc.where(long_stay()).groupBy("patient_durable_key").agg(F.max("admission_date_key").alias("k")).select(
        "patient_durable_key", decode_date_key("k").alias("hosp_hx_date")
    )
