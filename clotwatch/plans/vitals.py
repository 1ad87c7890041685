"""Vitals stage: weight and height in metric units, and body-mass index."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import key_of, key_window
from clotwatch.functions.text import norm
from clotwatch.operators.ranking import split_row_number
from clotwatch.operators.temporal import in_window
from clotwatch.sources.reader import Sources, live

# Unit factors: ounces to kilograms and inches to centimetres.
OUNCE_KG = Decimal("0.028349523")
INCH_CM = Decimal("2.54")
WEIGHT = "PATIENT WEIGHT"
HEIGHT = "PATIENT HEIGHT"


def vitals_window(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    """Live weight and height rows with date key in [I-12m, I), as kind / value_metric."""
    lo12, _ = key_window(cfg.as_of, 12, None)
    return metric_readings(live(src.vitals).where(in_window("date_key", lo12, key_of(cfg.as_of), hi_closed=False)))


def metric_readings(vt: DataFrame) -> DataFrame:
    """Weight and height rows with their kind and metric value."""
    vtype = norm("value_type")
    vt = vt.where(vtype.isin(WEIGHT, HEIGHT)).withColumn(
        "kind", F.when(vtype == WEIGHT, "weight").otherwise("height")
    )
    factor = F.when(F.col("kind") == "weight", F.lit(OUNCE_KG)).otherwise(F.lit(INCH_CM))
    exact = F.col("numeric_value") * factor
    return vt.withColumns({"value_exact": exact, "value_metric": exact.cast("decimal(28,10)")})


def weight_height_long(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Every weight and height reading of the year before I, ranked newest first per type.

    The rank is exact over all of a patient's readings, but each sort covers
    one (patient, type, hour) slice, so a patient with a large share of the
    readings is spread over many tasks.
    """
    vt = vitals_window(src, cfg).select(
        "flowsheet_value_key", "patient_durable_key", "kind", "value_metric", "taken_instant"
    )
    return split_row_number(
        vt,
        ["patient_durable_key", "kind"],
        ["taken_instant", "flowsheet_value_key"],
        F.date_trunc("hour", "taken_instant"),
    )


def latest_vitals_bmi(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Latest weight (kg) and height (cm) per patient, and BMI from the unrounded values.

    BMI is NULL when either input is NULL or the height is 0. All three are
    rounded half up to two places; the latest row's value counts even if NULL.
    """
    vt = vitals_window(src, cfg)
    order = F.struct("taken_instant", "flowsheet_value_key")

    def pick(kind: str):
        return F.max_by(F.struct("value_exact", "taken_instant"), F.when(F.col("kind") == kind, order))

    wide = vt.groupBy("patient_durable_key").agg(pick("weight").alias("w"), pick("height").alias("h"))
    weight_kg, height_cm, bmi = body_measures(F.col("w.value_exact"), F.col("h.value_exact"))
    return wide.select(
        "patient_durable_key", weight_kg, F.col("w.taken_instant").alias("weight_instant"),
        height_cm, F.col("h.taken_instant").alias("height_instant"), bmi,
    )


def body_measures(kg: Column, cm: Column) -> list[Column]:
    """weight_kg, height_cm and bmi from unrounded measures, each rounded half up to two places."""
    metres = cm / F.lit(Decimal(100))
    measures = {"weight_kg": kg, "height_cm": cm, "bmi": F.try_divide(kg, metres * metres)}
    return [F.round(value, 2).cast("decimal(18,2)").alias(name) for name, value in measures.items()]
