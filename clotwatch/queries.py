"""Runnable jobs: each takes a Spark session and a source location.

A location is a folder with one Parquet dataset per source table. Jobs that
write (typed copies, upserts, streams, daily snapshots) use a fresh folder
under the session's ``spark.checkpoint.dir``. The configuration carries the
run date and the site's own settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, is_real_key
from clotwatch.plans import (
    cohort, demographics, diagnoses, exposure, labs, medications, regimen, research, risk_model, staging,
    visits, vitals,
)
from clotwatch.sources import sinks, validation
from clotwatch.sources.reader import Sources, read_table, table_path
from clotwatch.streaming import lab_latest, upsert


DEFAULT = ScreeningConfig()


def _run(stage, spark: SparkSession, location: str, config: ScreeningConfig) -> DataFrame:
    return stage(Sources(spark, location), config)


# Cohort
def plan_status_flags(spark, location, config=DEFAULT):
    return _run(cohort.plan_status_flags, spark, location, config)


def plan_sequence_numbers(spark, location, config=DEFAULT):
    return _run(cohort.plan_sequence_numbers, spark, location, config)


def future_plan_cohort(spark, location, config=DEFAULT):
    return _run(cohort.future_plan_cohort, spark, location, config)


def plan_index_windows(spark, location, config=DEFAULT):
    return _run(cohort.plan_index_windows, spark, location, config)


def plan_cycle1_orders(spark, location, config=DEFAULT):
    return _run(cohort.plan_cycle1_orders, spark, location, config).select(
        "treatment_plan_key", "med_order_key", "medication_key", "drug_name", "start_date"
    )


# People
def patient_at_index(spark, location, config=DEFAULT):
    return _run(demographics.patient_at_index, spark, location, config).select(
        "patient_durable_key", "patient_key", "name", "primary_mrn", "birth_date", "sex"
    )


def demographic_features(spark, location, config=DEFAULT):
    return _run(demographics.demographic_features, spark, location, config).select(
        "patient_durable_key", "age", "sex", "clean_race", "clean_ethnicity"
    )


def provider_features(spark, location, config=DEFAULT):
    return _run(demographics.provider_features, spark, location, config)


def normalized_demographic_values(spark, location, config=DEFAULT):
    return _run(demographics.normalized_demographic_values, spark, location, config)


def patient_current_version_check(spark, location, config=DEFAULT):
    return _run(demographics.patient_current_version_check, spark, location, config)


def patient_version_overlaps(spark, location, config=DEFAULT):
    return _run(demographics.patient_version_overlaps, spark, location, config)


# Diagnoses
def diagnosis_classification(spark, location, config=DEFAULT):
    return _run(diagnoses.diagnosis_classification, spark, location, config)


def diagnosis_event_union(spark, location, config=DEFAULT):
    return _run(diagnoses.diagnosis_event_union, spark, location, config)


def primary_cancer_type(spark, location, config=DEFAULT):
    return _run(diagnoses.primary_cancer_type, spark, location, config)


def metastasis_features(spark, location, config=DEFAULT):
    return _run(diagnoses.metastasis_features, spark, location, config)


def vte_history(spark, location, config=DEFAULT):
    return _run(diagnoses.vte_history, spark, location, config)


def paralysis_history(spark, location, config=DEFAULT):
    return _run(diagnoses.paralysis_history, spark, location, config)


def modal_diagnosis_code(spark, location, config=DEFAULT):
    return _run(diagnoses.modal_diagnosis_code, spark, location, config)


def diagnosis_window_counts(spark, location, config=DEFAULT):
    return _run(diagnoses.diagnosis_window_counts, spark, location, config)


def cancer_code_first_last_dates(spark, location, config=DEFAULT):
    return _run(diagnoses.cancer_code_first_last_dates, spark, location, config)


def diagnosis_events_dedup(spark, location, config=DEFAULT):
    return _run(diagnoses.diagnosis_events_dedup, spark, location, config)


def distinct_patients_per_code_approx(spark, location, config=DEFAULT):
    return _run(diagnoses.distinct_patients_per_code_approx, spark, location, config)


def date_key_decoding(spark, location, config=DEFAULT):
    """Every distinct date key of the diagnosis events, decoded, with its integer realness."""
    dx = read_table(spark, location, "diagnosis_events")
    keys = dx.select(F.explode(F.array("start_date_key", "end_date_key")).alias("date_key")).where(
        F.col("date_key").isNotNull()
    ).distinct()
    return keys.select(
        "date_key",
        decode_date_key("date_key").alias("decoded"),
        F.when(is_real_key("date_key"), 1).otherwise(0).alias("is_real"),
    )


# Labs and vitals
def latest_labs(spark, location, config=DEFAULT):
    return _run(labs.latest_labs, spark, location, config)


def latest_lab_by_component(spark, location, config=DEFAULT):
    return _run(labs.latest_lab_by_component, spark, location, config)


def lab_value_quantiles_approx(spark, location, config=DEFAULT):
    return _run(labs.lab_value_quantiles_approx, spark, location, config)


def lab_unit_review(spark, location, config=DEFAULT):
    return _run(labs.lab_unit_review, spark, location, config)


def latest_vitals_bmi(spark, location, config=DEFAULT):
    return _run(vitals.latest_vitals_bmi, spark, location, config)


def weight_height_long(spark, location, config=DEFAULT):
    return _run(vitals.weight_height_long, spark, location, config)


# Medications
def medication_classification(spark, location, config=DEFAULT):
    return _run(medications.medication_classification, spark, location, config)


def given_dose_filter(spark, location, config=DEFAULT):
    return _run(medications.given_dose_filter, spark, location, config)


def order_component_expansion(spark, location, config=DEFAULT):
    return _run(medications.order_component_expansion, spark, location, config)


def inpatient_admins_during_stay(spark, location, config=DEFAULT):
    return _run(medications.inpatient_admins_during_stay, spark, location, config)


def inpatient_anticoagulant_doses(spark, location, config=DEFAULT):
    return _run(medications.inpatient_anticoagulant_doses, spark, location, config)


def active_med_orders_on_date(spark, location, config=DEFAULT):
    return _run(medications.active_med_orders_on_date, spark, location, config)


def reported_meds_in_force(spark, location, config=DEFAULT):
    return _run(medications.reported_meds_in_force, spark, location, config)


def outpatient_drug_name_lists(spark, location, config=DEFAULT):
    return _run(medications.outpatient_drug_name_lists, spark, location, config)


def inpatient_med_exposure(spark, location, config=DEFAULT):
    return _run(medications.inpatient_med_exposure, spark, location, config)


def outpatient_med_exposure(spark, location, config=DEFAULT):
    return _run(medications.outpatient_med_exposure, spark, location, config)


def reported_med_exposure(spark, location, config=DEFAULT):
    return _run(medications.reported_med_exposure, spark, location, config)


# Visits, staging, regimen
def department_classification(spark, location, config=DEFAULT):
    return _run(visits.department_classification, spark, location, config)


def visit_features(spark, location, config=DEFAULT):
    return _run(visits.visit_features, spark, location, config)


def hospitalization_history(spark, location, config=DEFAULT):
    return _run(visits.hospitalization_history, spark, location, config)


def stage_events(spark, location, config=DEFAULT):
    return _run(staging.stage_events, spark, location, config)


def stage_features(spark, location, config=DEFAULT):
    return _run(staging.stage_features, spark, location, config)


def therapy_classification(spark, location, config=DEFAULT):
    return _run(regimen.therapy_classification, spark, location, config)


def drug_leading_token(spark, location, config=DEFAULT):
    return _run(regimen.drug_leading_token, spark, location, config)


def regimen_features(spark, location, config=DEFAULT):
    return _run(regimen.regimen_features, spark, location, config)


# Research
def plan_start_features(spark, location, config=DEFAULT):
    return _run(research.plan_start_features, spark, location, config)


def risk_score_validation(spark, location, config=DEFAULT):
    return _run(research.risk_score_validation, spark, location, config)


def vte_incidence_by_statin_use(spark, location, config=DEFAULT):
    return _run(research.vte_incidence_by_statin_use, spark, location, config)


def site_vte_risk_model(spark, location, config=DEFAULT):
    return _run(risk_model.site_vte_risk_model, spark, location, config)


def anticoagulant_treatment_periods(spark, location, config=DEFAULT):
    return _run(exposure.anticoagulant_treatment_periods, spark, location, config)


def research_event_timeline(spark, location, config=DEFAULT):
    """Needs a configuration with a pseudonym_secret."""
    return _run(research.research_event_timeline, spark, location, config)


def load_and_validate_sources(spark, location, config=DEFAULT):
    return validation.load_and_validate_sources(spark, location, sinks.shared_dir(spark, "typed_sources"))


def check_unique_keys(spark, location, config=DEFAULT):
    return validation.check_unique_keys(Sources(spark, location))


def orphan_reference_check(spark, location, config=DEFAULT):
    return validation.orphan_reference_check(Sources(spark, location))


def date_key_audit(spark, location, config=DEFAULT):
    return validation.date_key_audit(Sources(spark, location))


def patient_skew_profile(spark, location, config=DEFAULT, top_n: int = 10):
    return validation.patient_skew_profile(Sources(spark, location), top_n=top_n)


# Incremental
def lab_results_dedup_upsert(spark, location, config=DEFAULT):
    """Merge the lab deliveries into a clean keyed table (one row per lab_result_key)."""
    target = sinks.shared_dir(spark, "lab_results_clean")
    return upsert.upsert_new_keys(spark, read_table(spark, location, "lab_results"), target, "lab_result_key")


def lab_latest_stream(spark, location, config=DEFAULT):
    """Stream the location's lab results into the latest-per-component table."""
    work = sinks.shared_dir(spark, "lab_latest")
    return lab_latest.run_lab_latest_stream(
        spark, table_path(location, "lab_results"), f"{work}/table", f"{work}/checkpoint"
    )
