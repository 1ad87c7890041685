"""Regimen stage: therapy classes of each plan's cycle-1 medication orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key
from clotwatch.operators.aggregate import ordered_name_list
from clotwatch.plans.agents import IMMUNE_CLASSES, drug_agent, therapy_class
from clotwatch.plans.cohort import plan_cycle1_orders
from clotwatch.sources.reader import Sources

# Report groups and the therapy classes in each.
THERAPY_GROUPS = {
    "chemo": ["chemo"],
    "endo": ["endo"],
    "target": ["target"],
    "immune": list(IMMUNE_CLASSES),
}


def therapy_classification(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Each medication's agent and therapy class (NULL when not an anticancer agent)."""
    meds = src.medications.select("medication_key", "name")
    agent = drug_agent(F.col("name"))
    return meds.withColumn("agent", agent).withColumn("therapy_class", therapy_class(F.col("agent")))


def drug_leading_token(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return src.medications.select("medication_key", drug_agent(F.col("name")).alias("agent"))


def regimen_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig(), plans: DataFrame | None = None) -> DataFrame:
    """Per plan with a known-agent cycle-1 order: flags, latest start and name lists per group.

    Flags, dates and names use only orders with a start key; a plan whose
    known-agent orders all lack one has flags 0. ImmuneNames is the greatest
    of the three immune sub-lists, not their union.
    """
    orders = plan_cycle1_orders(src, cfg)
    if plans is not None:
        orders = orders.join(plans.select("treatment_plan_key"), "treatment_plan_key", "left_semi")
    orders = orders.withColumn("therapy_class", therapy_class(drug_agent(F.col("name")))).where(
        F.col("therapy_class").isNotNull()
    )
    started = F.col("start_date_key").isNotNull()
    cls = F.col("therapy_class")
    d = decode_date_key("start_date_key")
    aggs = []
    for g, classes in THERAPY_GROUPS.items():
        in_g = started & cls.isin(classes)
        aggs += [
            F.max(F.when(in_g, 1).otherwise(0)).alias(f"has_{g}"),
            F.max(F.when(in_g, d)).alias(f"{g}_date"),
        ]
        if g != "immune":
            aggs.append(ordered_name_list(F.col("name"), in_g).alias(f"{g}_names"))
    for c in IMMUNE_CLASSES:
        aggs.append(ordered_name_list(F.col("name"), started & (cls == c)).alias(f"_names_{c}"))
    out = orders.groupBy("treatment_plan_key").agg(*aggs)
    return out.withColumn(
        "immune_names", F.greatest(*[F.col(f"_names_{c}") for c in IMMUNE_CLASSES])
    ).drop(*[f"_names_{c}" for c in IMMUNE_CLASSES])
