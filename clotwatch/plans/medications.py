"""Medication stage: drug flags and the three exposure sources.

* inpatient: doses given during a hospital stay that covers the index date,
  matched through the patient's stays and the dose's order components;
* outpatient: components of outpatient orders in force on the index date;
* reported: medication events in force on the index date without an order.

Counts are of joined rows (a dose inside two covering stays counts twice, a
component listed twice counts twice); no step deduplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, key_of
from clotwatch.functions.text import norm
from clotwatch.operators.aggregate import count_by_flag, ordered_name_list
from clotwatch.operators.rules import contains_any, flag
from clotwatch.operators.temporal import active_on, real_key, still_open_on
from clotwatch.sources.reader import Sources, live

ANTICOAGULANTS = "ANTICOAGULANTS"
CITRATE = "ANTICOAGULANTS - CITRATE-BASED"
CARDIOVASCULAR = "CARDIOVASCULAR"
CONTRAINDICATED_ROUTES = ["ORAL", "INJECTION", "INTRAVENOUS"]
HEPARINS = "HEPARINS"
LMW_HEPARINS = "LOW MOLECULAR WEIGHT HEPARINS"
# Infusion rates at which an inpatient heparin counts as anticoagulation.
HEPARIN_RATE_UNITS = ["UNITS/HR", "UNITS/KG/HR"]
# Prophylactic low-molecular-weight heparin strengths, which do not count.
PROPHYLACTIC_STRENGTHS = ["30 MG", "40 MG"]
# Administration actions that record a dose actually given.
GIVEN_PREFIXES = ["GIVEN", "NEW"]
GIVEN_ACTIONS = ["BOLUS", "PUSH", "RESTARTED", "IV RESUME", "PATCH APPLIED", "PATIENT/FAMILY ADMIN"]

FLAGS = ["ac", "contraind", "statin"]


def medication_flags(meds: DataFrame, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Add is_anticoagulant, is_contraindicated and is_statin (0/1, never NULL)."""
    tclass = F.upper("therapeutic_class")
    sub = F.upper("pharmaceutical_subclass")
    ac = (tclass == ANTICOAGULANTS) & sub.isNotNull() & (sub != CITRATE)
    contra = F.upper("route").isin(CONTRAINDICATED_ROUTES) & contains_any(
        F.upper("generic_name"), cfg.contraindicated_names
    )
    statin = (tclass == CARDIOVASCULAR) & F.upper("simple_generic_name").contains("STATIN")
    return meds.withColumns(
        {"is_anticoagulant": flag(ac), "is_contraindicated": flag(contra), "is_statin": flag(statin)}
    )


def medication_classification(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return medication_flags(src.medications, cfg).select(
        "medication_key", "is_anticoagulant", "is_contraindicated", "is_statin"
    )


def given(action: Column) -> Column:
    """True when an administration action records a dose given."""
    up = F.upper(action)
    cond = up.isin(GIVEN_ACTIONS)
    for p in GIVEN_PREFIXES:
        cond = cond | up.startswith(p)
    return F.coalesce(cond, F.lit(False))


def given_doses(src: Sources) -> DataFrame:
    return live(src.med_admins).where(given(F.col("administration_action")))


def given_dose_filter(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return given_doses(src).select(
        "patient_durable_key", "med_order_key", "administration_date_key", "administration_action", "dose_unit"
    )


def order_components(orders: DataFrame, meds: DataFrame) -> DataFrame:
    """One row per element of an order's components list that names a medication.

    Repeated elements repeat; empty and NULL lists yield nothing. The
    medication table is fixed-size, so the planner broadcasts it.
    """
    exploded = orders.select("*", F.explode("components").alias("component_key")).drop("medication_key")
    return exploded.join(meds.withColumnRenamed("medication_key", "component_key"), "component_key", "inner").withColumnRenamed(
        "component_key", "medication_key"
    )


def order_component_expansion(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    orders = live(src.med_orders).select("med_order_key", "patient_durable_key", "components", "medication_key")
    meds = src.medications.select("medication_key", "simple_generic_name", "therapeutic_class")
    return order_components(orders, meds).select(
        "med_order_key", "patient_durable_key", "medication_key", "simple_generic_name", "therapeutic_class"
    )


def covering_stays(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    """Hospital stays covering I: real admission on or before I, discharge NULL or on/after I.

    A discharge key of -1 is not an open stay here.
    """
    i_key = key_of(cfg.as_of)
    enc = live(src.encounters).where(
        real_key("admission_date_key")
        & (F.col("admission_date_key") <= i_key)
        & (F.col("discharge_date_key").isNull() | (F.col("discharge_date_key") >= i_key))
    )
    return enc.select("patient_durable_key", "encounter_key", "admission_date_key", "discharge_date_key")


def inpatient_admins(src: Sources, cfg: ScreeningConfig, admins: DataFrame | None = None) -> DataFrame:
    """Given doses inside a covering stay ([admission, discharge or I]) or on I itself.

    An equi-join on patient with a range residual; the stays side is the few
    stays open on one day, which AQE broadcasts when it is small.
    """
    i_key = key_of(cfg.as_of)
    stays = covering_stays(src, cfg).alias("s")
    doses = (admins if admins is not None else given_doses(src)).alias("a")
    dk = F.col("a.administration_date_key")
    inside = (dk >= F.col("s.admission_date_key")) & (
        dk <= F.coalesce(F.col("s.discharge_date_key"), F.lit(i_key))
    )
    joined = stays.join(
        doses,
        (F.col("s.patient_durable_key") == F.col("a.patient_durable_key")) & (inside | (dk == i_key)),
        "inner",
    )
    return joined.select(
        F.col("s.patient_durable_key").alias("patient_durable_key"),
        F.col("s.encounter_key").alias("encounter_key"),
        F.col("a.med_order_key").alias("med_order_key"),
        F.col("a.administration_date_key").alias("administration_date_key"),
        F.col("a.administration_action").alias("administration_action"),
        F.col("a.dose_unit").alias("dose_unit"),
    )


def inpatient_admins_during_stay(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Doses during a covering stay, one row per (stay, administration row) pair."""
    return inpatient_admins(src, cfg, live(src.med_admins))


def _inpatient_ac_rule(sub: Column, unit: Column, strength: Column) -> Column:
    """Inpatient anticoagulant unit and strength rules."""
    prophylactic = F.lit(False)
    for s in PROPHYLACTIC_STRENGTHS:
        prophylactic = prophylactic | strength.startswith(s)
    return (
        ((sub == HEPARINS) & unit.isin(HEPARIN_RATE_UNITS))
        | ((sub == LMW_HEPARINS) & ~prophylactic)
        | ~sub.isin(HEPARINS, LMW_HEPARINS)
    )


def _dose_components(src: Sources, doses: DataFrame, cfg: ScreeningConfig, drugs: str) -> DataFrame:
    """Doses with those components of their orders that are ``drugs``, a condition on the medication flags.

    Orders are cut to such components before they meet the doses.
    """
    orders = live(src.med_orders).select("med_order_key", "components")
    return doses.join(order_components(orders, medication_flags(src.medications, cfg).where(drugs)), "med_order_key")


def inpatient_anticoagulant_doses(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Given doses whose order components count as inpatient anticoagulation."""
    rows = _dose_components(src, given_doses(src), cfg, "is_anticoagulant = 1")
    keep = (F.col("is_anticoagulant") == 1) & F.coalesce(
        _inpatient_ac_rule(F.upper("pharmaceutical_subclass"), F.upper("dose_unit"), F.upper("strength")),
        F.lit(False),
    )
    return rows.where(keep).select(
        "patient_durable_key", "med_order_key", "medication_key", "administration_date_key", "simple_generic_name"
    )


def inpatient_med_long(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    """Flagged components of doses given during a covering stay (ac / contraind / statin)."""
    flagged = "is_anticoagulant = 1 or is_contraindicated = 1 or is_statin = 1"
    rows = _dose_components(src, inpatient_admins(src, cfg), cfg, flagged)
    ac = (F.col("is_anticoagulant") == 1) & F.coalesce(
        _inpatient_ac_rule(F.upper("pharmaceutical_subclass"), F.upper("dose_unit"), F.upper("strength")),
        F.lit(False),
    )
    return _tag(rows, ac, "administration_date_key")


def _tag(rows: DataFrame, ac: Column, date_key: str) -> DataFrame:
    tagged = rows.withColumns(
        {
            "ac": F.coalesce(ac, F.lit(False)),
            "contraind": F.col("is_contraindicated") == 1,
            "statin": F.col("is_statin") == 1,
        }
    )
    return tagged.where(F.col("ac") | F.col("contraind") | F.col("statin")).select(
        "patient_durable_key", "medication_key", "simple_generic_name", F.col(date_key).alias("date_key"),
        "ac", "contraind", "statin",
    )


def _outpatient_reported_ac() -> Column:
    return (F.col("is_anticoagulant") == 1) & (F.upper("pharmaceutical_subclass") != HEPARINS)


def active_orders(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    """Live orders in force on I: started or ordered by then, neither end passed.

    Grouped later by the order's own patient, so a patient-scoped source may cut them.
    """
    i_key = key_of(cfg.as_of)
    return live(src.patient_rows("med_orders")).where(
        active_on(["start_date_key", "ordered_date_key"], ["end_date_key", "discontinued_date_key"], i_key)
    )


def active_med_orders_on_date(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return active_orders(src, cfg).select(
        "med_order_key", "patient_durable_key", "medication_key", decode_date_key("start_date_key").alias("start_date")
    )


def outpatient_med_long(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    """Flagged components of outpatient, non-pending orders in force on I."""
    orders = active_orders(src, cfg).where(
        (norm("mode") == "OUTPATIENT") & (F.col("is_pending").isNull() | (F.col("is_pending") != 1))
    ).select("med_order_key", "patient_durable_key", "components", "medication_key", "start_date_key")
    rows = order_components(orders, medication_flags(src.medications, cfg))
    return _tag(rows, _outpatient_reported_ac(), "start_date_key")


def reported_meds(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    """Live medication events in force on I that were not placed as orders."""
    i_key = key_of(cfg.as_of)
    return live(src.med_events).where(
        (F.col("med_order_key").isNull() | (F.col("med_order_key") < 0))
        & (F.col("start_date_key") <= i_key)
        & still_open_on("end_date_key", i_key)
    )


def reported_meds_in_force(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return reported_meds(src, cfg).select(
        "patient_durable_key", "medication_key", "start_date_key", decode_date_key("start_date_key").alias("start_date")
    )


def reported_med_long(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    events = reported_meds(src, cfg).select("patient_durable_key", "medication_key", "start_date_key")
    rows = events.join(medication_flags(src.medications, cfg), "medication_key", "inner")
    return _tag(rows, _outpatient_reported_ac(), "start_date_key")


def exposure(long: DataFrame) -> DataFrame:
    """Per patient and flag: row count, latest valid date and sorted distinct names (9 columns)."""
    aggs = []
    d = decode_date_key("date_key")
    name = F.col("simple_generic_name")
    for f in FLAGS:
        p = F.col(f)
        aggs += [
            count_by_flag(p).alias(f"{f}_count"),
            F.max(F.when(p, d)).alias(f"{f}_date"),
            ordered_name_list(name, p).alias(f"{f}_names"),
        ]
    return long.groupBy("patient_durable_key").agg(*aggs)


def inpatient_med_exposure(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return exposure(inpatient_med_long(src, cfg))


def outpatient_med_exposure(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return exposure(outpatient_med_long(src, cfg))


def reported_med_exposure(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return exposure(reported_med_long(src, cfg))


def outpatient_drug_name_lists(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Sorted distinct simple generic names of each patient's outpatient order components."""
    orders = live(src.med_orders).where(norm("mode") == "OUTPATIENT").select(
        "med_order_key", "patient_durable_key", "components", "medication_key"
    )
    rows = order_components(orders, src.medications.select("medication_key", "simple_generic_name"))
    named = rows.where(F.col("simple_generic_name").isNotNull() & (F.col("simple_generic_name") != ""))
    return named.groupBy("patient_durable_key").agg(
        F.array_sort(F.collect_set("simple_generic_name")).alias("names")
    ).select("patient_durable_key", F.array_join("names", ",").alias("names"), F.size("names").alias("n_names"))
