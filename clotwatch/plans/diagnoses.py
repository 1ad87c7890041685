"""Diagnosis stage: code classification, the shared long table and its summaries.

The long table keeps encounter-type diagnoses (EVENT) and ongoing conditions
(COND) that have not ended before the index date. Metastasis, VTE and
paralysis history come from one aggregate over it; the primary cancer type is
a modal value with ordered tie-breaks, also built from aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, is_open_end, key_of, key_window
from clotwatch.functions.text import norm
from clotwatch.operators.aggregate import modal_value
from clotwatch.operators.rules import flag
from clotwatch.operators.temporal import in_window, real_key
from clotwatch.plans import codes
from clotwatch.sources.reader import Sources, live

ICD10 = "ICD-10-CM"
EVENT_TYPES = ["ENCOUNTER DIAGNOSIS", "BILLING DIAGNOSIS"]
CONDITION_TYPES = ["MEDICAL HISTORY", "PROBLEM LIST", "HOSPITAL PROBLEM"]


def classify_codes(df: DataFrame, code: str = "code") -> DataFrame:
    """Add cancer_type, vte_type, is_metastatic and is_paralysis from a normalized code."""
    c = F.col(code)
    return df.withColumns(
        {
            "cancer_type": codes.cancer_type(c),
            "vte_type": codes.vte_type(c),
            "is_metastatic": flag(codes.is_metastatic(c)),
            "is_paralysis": flag(codes.is_paralysis(c)),
        }
    )


def diagnosis_classification(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Every distinct normalized ICD-10-CM code with its four classifications."""
    dx = src.diagnosis_events.where(norm("code_set") == ICD10).select(norm("code").alias("code")).distinct()
    return classify_codes(dx)


def diagnosis_event_union(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Qualifying diagnosis rows tagged EVENT or COND (bag semantics).

    Rows have a real start key no later than I + 3 months; conditions must
    also be open or end on or after I.
    """
    i_key = key_of(cfg.as_of)
    _, hi = key_window(cfg.as_of, None, 3)
    dx = live(src.diagnosis_events).where(real_key("start_date_key") & (F.col("start_date_key") <= hi))
    kind = norm("type")
    tagged = dx.where(norm("code_set") == ICD10).withColumn(
        "kind",
        F.when(kind.isin(EVENT_TYPES), "EVENT").when(
            kind.isin(CONDITION_TYPES) & (is_open_end("end_date_key") | (F.col("end_date_key") >= i_key)), "COND"
        ),
    )
    return tagged.where(F.col("kind").isNotNull()).select(
        "patient_durable_key",
        "diagnosis_key",
        norm("code").alias("code"),
        "kind",
        "start_date_key",
        decode_date_key("start_date_key").alias("start_date"),
    )


def diagnosis_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Primary cancer type and metastasis, VTE and paralysis history per patient, from one scan."""
    return summarize_history(diagnosis_event_union(src, cfg), cfg)


def summarize_history(events: DataFrame, cfg: ScreeningConfig) -> DataFrame:
    """The four diagnosis features of each patient with a row that counts for one of them.

    cancer_type: the type with the most rows within [I-3m, I+3m], ties to the
    earliest key, then the name. has_metastatic_icd / metastatic_icd_date: a
    metastatic code within [I-3m, I+3m] and the earliest of their valid dates.
    vte_hx_date: latest VTE key on or before I, any lookback.
    paralysis_hx_date: latest paralysis key within [I-12m, I]. The history
    dates decode the chosen key, so an invalid key gives NULL.

    Two aggregates, both combined map-side: per (patient, cancer type in the
    window) and then per patient, which picks the modal type and folds the
    history partials.
    """
    i_key = key_of(cfg.as_of)
    lo3, hi3 = key_window(cfg.as_of, 3, 3)
    lo12, _ = key_window(cfg.as_of, 12, None)
    dx = classify_codes(events)
    key = F.col("start_date_key")
    in3 = in_window(key, lo3, hi3)
    cancer = F.col("cancer_type").isNotNull() & in3
    met = (F.col("is_metastatic") == 1) & in3
    vte = F.col("vte_type").isNotNull() & (key <= i_key)
    par = (F.col("is_paralysis") == 1) & in_window(key, lo12, i_key)
    per_type = (
        dx.where(cancer | met | vte | par)
        .withColumn("window_type", F.when(cancer, F.col("cancer_type")))
        .groupBy("patient_durable_key", "window_type")
        .agg(
            F.count_if(cancer).alias("n_rows"),
            F.min(F.when(cancer, key)).alias("first_key"),
            F.max(met).alias("has_met"),
            F.min(F.when(met, F.col("start_date"))).alias("met_date"),
            F.max(F.when(vte, key)).alias("vte_key"),
            F.max(F.when(par, key)).alias("paralysis_key"),
        )
    )
    typed = F.col("window_type").isNotNull()
    agg = per_type.groupBy("patient_durable_key").agg(
        F.min_by(
            F.struct(F.col("window_type").alias("cancer_type"), "n_rows", "first_key"),
            F.when(typed, F.struct(-F.col("n_rows"), F.col("first_key"), F.col("window_type"))),
        ).alias("top"),
        F.max("has_met").alias("has_met"),
        F.min("met_date").alias("met_date"),
        F.max("vte_key").alias("vte_key"),
        F.max("paralysis_key").alias("paralysis_key"),
    )
    return agg.select(
        "patient_durable_key",
        F.col("top.cancer_type").alias("cancer_type"),
        F.col("top.n_rows").cast("long").alias("cancer_rows"),
        F.col("top.first_key").alias("cancer_first_key"),
        flag(F.col("has_met")).alias("has_metastatic_icd"),
        F.col("met_date").alias("metastatic_icd_date"),
        decode_date_key("vte_key").alias("vte_hx_date"),
        decode_date_key("paralysis_key").alias("paralysis_hx_date"),
        "vte_key",
        "paralysis_key",
    )


def _history_between(src: Sources, cfg: ScreeningConfig, low: int | None, high: int) -> DataFrame:
    """The diagnosis features from the rows of one date window, which bounds the scan."""
    events = diagnosis_event_union(src, cfg).where(in_window("start_date_key", low, high))
    return summarize_history(events, cfg)


def metastasis_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return _history_between(src, cfg, *key_window(cfg.as_of, 3, 3)).where("has_metastatic_icd = 1").select(
        "patient_durable_key", "has_metastatic_icd", "metastatic_icd_date"
    )


def vte_history(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    return _history_between(src, cfg, None, key_of(cfg.as_of)).where(F.col("vte_key").isNotNull()).select(
        "patient_durable_key", "vte_hx_date"
    )


def paralysis_history(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    low, _ = key_window(cfg.as_of, 12, None)
    return _history_between(src, cfg, low, key_of(cfg.as_of)).where(F.col("paralysis_key").isNotNull()).select(
        "patient_durable_key", "paralysis_hx_date"
    )


def primary_cancer_type(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Cancer type with the most rows within [I-3m, I+3m]; ties to the earliest key, then the name."""
    return _history_between(src, cfg, *key_window(cfg.as_of, 3, 3)).where(F.col("cancer_type").isNotNull()).select(
        "patient_durable_key",
        "cancer_type",
        F.col("cancer_rows").alias("n_rows"),
        F.col("cancer_first_key").alias("first_date_key"),
    )


def modal_diagnosis_code(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Most frequent code within [I-3m, I+3m]; ties to the earliest key, then the code."""
    lo3, hi3 = key_window(cfg.as_of, 3, 3)
    dx = live(src.diagnosis_events).where(
        (F.col("code_set") == ICD10) & in_window("start_date_key", lo3, hi3)
    ).select("patient_durable_key", norm("code").alias("code"), "start_date_key")
    top = modal_value(dx, ["patient_durable_key"], "code", "start_date_key")
    return top.select("patient_durable_key", "code", "n_rows", F.col("first_time").alias("first_date_key"))


def diagnosis_window_counts(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Diagnosis rows within [I-3m, I+3m] per patient: total, encounter and condition counts."""
    lo3, hi3 = key_window(cfg.as_of, 3, 3)
    dx = live(src.diagnosis_events).where(in_window("start_date_key", lo3, hi3))
    kind = norm("type")
    return dx.groupBy("patient_durable_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(kind.isin(EVENT_TYPES)).cast("long").alias("n_encounter"),
        F.count_if(kind.isin(CONDITION_TYPES)).cast("long").alias("n_condition"),
        F.min("start_date_key").alias("first_date_key"),
        F.max("start_date_key").alias("last_date_key"),
    )


def cancer_code_first_last_dates(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """First and last valid date per patient and primary-cancer category (skin and secondary sites excluded)."""
    dx = live(src.diagnosis_events).where((F.col("code_set") == ICD10) & real_key("start_date_key"))
    code = norm("code")
    excluded = F.lit(False)
    for p in codes.NON_PRIMARY_CANCER_PREFIXES:
        excluded = excluded | code.startswith(p)
    kept = dx.where(code.startswith("C") & ~excluded).select(
        "patient_durable_key",
        F.substring(code, 1, 3).alias("category"),
        decode_date_key("start_date_key").alias("d"),
    )
    return kept.groupBy("patient_durable_key", "category").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )


def diagnosis_events_dedup(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Distinct diagnosis rows over all eight columns, with the number of copies of each."""
    dx = src.diagnosis_events
    return dx.groupBy(*dx.columns).agg(F.count(F.lit(1)).alias("n_copies"))


# Codes whose sketch estimate falls below this are recounted exactly.
EXACT_BELOW = 1000


def distinct_patients_per_code_approx(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Distinct patients per ICD-10-CM code: a HyperLogLog estimate, exact for small codes.

    The sketch (relative error 1%) is combined map-side, so a code held by
    most of the table costs one small buffer per task. Codes estimated below
    EXACT_BELOW patients are recounted exactly from distinct (code, patient)
    pairs, which are few by construction.
    """
    dx = live(src.diagnosis_events).where(F.col("code_set") == ICD10).select(
        norm("code").alias("code"), "patient_durable_key"
    )
    approx = dx.groupBy("code").agg(F.approx_count_distinct("patient_durable_key", 0.01).alias("approx"))
    small = approx.where(F.col("approx") < EXACT_BELOW).select("code")
    exact = (
        dx.join(small, "code", "left_semi")
        .distinct()
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return approx.join(exact, "code", "left").select(
        "code", F.coalesce("exact", "approx").cast("long").alias("n_patients")
    )
