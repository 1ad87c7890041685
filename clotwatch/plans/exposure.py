"""Medication exposure over time: unbroken anticoagulant periods, and statins on any date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, encode_date_key
from clotwatch.functions.text import norm
from clotwatch.operators.temporal import active_on, joined_periods, real_key, still_open_on
from clotwatch.plans import medications
from clotwatch.sources.reader import Sources, live


def _outpatient_orders(src: Sources) -> DataFrame:
    return live(src.med_orders).where(
        (norm("mode") == "OUTPATIENT") & (F.col("is_pending").isNull() | (F.col("is_pending") != 1))
    )


def _reported(src: Sources) -> DataFrame:
    return live(src.med_events).where(F.col("med_order_key").isNull() | (F.col("med_order_key") < 0))


def _date(key: str) -> Column:
    """The key's date if it is a real one after 1900-01-01 and before year 9999."""
    return F.when(real_key(key) & (F.col(key) < 99990101), decode_date_key(key))


def anticoagulant_treatment_periods(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Each patient's outpatient and reported anticoagulant records joined into unbroken treatment periods.

    One row per period: first_day, last_day (NULL while it is open) and drugs.
    Records are reduced to one per patient, first day and drug before they are
    put in order, so no patient brings more rows than days and drugs.
    """
    drugs = medications.medication_flags(src.medications, cfg).where(
        (F.col("is_anticoagulant") == 1) & (norm("pharmaceutical_subclass") != medications.HEPARINS)
    ).select("medication_key", "simple_generic_name")
    orders = _outpatient_orders(src).select(
        "patient_durable_key", F.coalesce(_date("start_date_key"), _date("ordered_date_key")).alias("first_day"),
        F.least(_date("end_date_key"), _date("discontinued_date_key")).alias("last_day"), "components", "medication_key",
    )
    records = medications.order_components(orders, drugs).drop("components", "medication_key")
    reported = _reported(src).join(drugs, "medication_key").select(
        "patient_durable_key", _date("start_date_key").alias("first_day"), _date("end_date_key").alias("last_day"),
        "simple_generic_name",
    )
    records = records.unionByName(reported).where("first_day is not null and (last_day is null or last_day >= first_day)")
    is_open = F.max(F.col("last_day").isNull())
    records = records.groupBy("patient_durable_key", "first_day", "simple_generic_name").agg(
        F.when(~is_open, F.max("last_day")).alias("last_day")
    )
    names = F.array_join(F.array_sort(F.collect_set(F.nullif("simple_generic_name", F.lit("")))), ",")
    periods = joined_periods(records, ["patient_durable_key"], "first_day", "last_day", names.alias("drugs"))
    return periods.select("patient_durable_key", "first_day", "last_day", F.nullif("drugs", F.lit("")).alias("drugs"))


def on_statin(src: Sources, people: DataFrame, date: str, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Those of ``people`` (a row per patient) who take a statin on their own ``date``, ordered or reported.

    Orders and reports are cut to statins before they meet the patients.
    """
    statins = medications.medication_flags(src.medications, cfg).where("is_statin = 1").select("medication_key")
    orders = _outpatient_orders(src).select(
        "patient_durable_key", "components", "medication_key", "start_date_key", "ordered_date_key", "end_date_key",
        "discontinued_date_key",
    )
    dated = people.select("patient_durable_key", encode_date_key(date).alias("at_key"))
    ordered = medications.order_components(orders, statins).join(dated, "patient_durable_key").where(
        active_on(["start_date_key", "ordered_date_key"], ["end_date_key", "discontinued_date_key"], "at_key")
    )
    reported = _reported(src).join(statins, "medication_key").join(dated, "patient_durable_key").where(
        (F.col("start_date_key") <= F.col("at_key")) & still_open_on("end_date_key", "at_key")
    )
    return ordered.select("patient_durable_key").unionByName(reported.select("patient_durable_key")).distinct()
