"""Lab stage: analyte classification and as-of lookups of the latest result.

The latest result per (patient, analyte) is a max_by aggregate ordered by
collection time then result key, combined map-side. A patient holding a
tenth of all lab rows therefore costs one partial row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, key_of, key_window
from clotwatch.functions.text import norm, norm_empty
from clotwatch.operators.aggregate import top_one_per_group
from clotwatch.operators.rules import classify_first_match
from clotwatch.operators.temporal import in_window
from clotwatch.sources.reader import Sources, live

CMP = "COMPREHENSIVE METABOLIC PANEL"

# Analyte rules: LOINC codes, or (procedure names, procedure prefixes,
# component names, component prefixes) matched together. First match wins.
LAB_RULES = [
    ("PLT", ["777-3", "778-1", "13056-7", "26515-7", "26516-5", "49497-1", "74775-8", "74464-9", "97995-5"],
     ["PLATELET"], ["CBC"], ["PLATELET", "PLATELETS"], ["PLT"]),
    ("WBC", ["804-5", "6690-2", "12227-5", "26464-8", "33256-9", "49498-9"],
     [], ["CBC"], ["WHITE BLOOD CELL COUNT"], ["WBC"]),
    ("HGB", ["718-7", "14775-1", "20509-6", "30313-1", "30350-3", "30351-1", "30352-9", "55782-7", "76768-1",
             "76769-9", "97556-5", "97550-8", "97555-7"],
     [], ["CBC"], ["HEMOGLOBIN"], ["HGB"]),
    ("ALT", ["1742-6", "1743-4", "1744-2", "76625-3", "77144-4"],
     [CMP, "LIVER PROFILE", "HEPATIC FUNCTION PANEL", "ALT"], ["ALANINE AMINOTRA"], ["ALT"], []),
    ("AST", ["1920-8", "30239-8", "88112-8"],
     [CMP, "LIVER PROFILE", "HEPATIC FUNCTION PANEL", "AST"], [], ["AST"], []),
    ("CR", ["2160-0", "21232-4", "35203-9", "38483-4"],
     [CMP, "BASIC METABOLIC PANEL"], [], ["CREATININE", "CR"], []),
]
ANALYTES = [r[0] for r in LAB_RULES]


def _names_match(c, exact, prefixes):
    cond = F.lit(False)
    if exact:
        cond = cond | c.isin(exact)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def lab_analyte() -> F.Column:
    """Analyte label of a result row, or NULL (units are neither checked nor converted)."""
    loinc = F.trim("loinc_code")
    proc = norm("procedure_name")
    comp = norm("component_name")
    rules = []
    for label, loincs, proc_exact, proc_prefix, comp_exact, comp_prefix in LAB_RULES:
        pred = loinc.isin(loincs) | (
            _names_match(proc, proc_exact, proc_prefix) & _names_match(comp, comp_exact, comp_prefix)
        )
        rules.append((label, F.coalesce(pred, F.lit(False))))
    return classify_first_match(rules)


def lab_window(src: Sources, cfg: ScreeningConfig) -> DataFrame:
    """Live results with prioritized key in [I-3m, I): the index day is excluded."""
    lo3, _ = key_window(cfg.as_of, 3, None)
    return live(src.lab_results).where(
        in_window("prioritized_date_key", lo3, key_of(cfg.as_of), hi_closed=False)
    )


def latest_labs(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Latest value and time of each of the six analytes per patient (12 columns).

    The chosen row's value is kept even when NULL, hiding earlier values.
    One aggregate: six max_by picks over the classified rows.
    """
    labs = lab_window(src, cfg).withColumn("analyte", lab_analyte()).where(F.col("analyte").isNotNull())
    order = F.struct("collection_instant", "lab_result_key")
    aggs = []
    for a in ANALYTES:
        is_a = F.col("analyte") == a
        aggs.append(
            F.max_by(F.struct("numeric_value", "collection_instant"), F.when(is_a, order)).alias(a)
        )
    wide = labs.groupBy("patient_durable_key").agg(*aggs)
    names = {"PLT": "plt", "WBC": "wbc", "HGB": "hgb", "ALT": "alt", "AST": "ast", "CR": "cr"}
    cols = ["patient_durable_key"]
    for a, n in names.items():
        cols += [
            F.col(f"{a}.numeric_value").alias(f"{n}_value"),
            F.col(f"{a}.collection_instant").alias(f"{n}_instant"),
        ]
    return wide.select(*cols)


def latest_lab_by_component(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Latest result per (patient, lab component) in [I-3m, I); copies count once."""
    return top_one_per_group(
        lab_window(src, cfg),
        ["patient_durable_key", "lab_component_key"],
        [F.col("collection_instant"), F.col("lab_result_key")],
        ["lab_result_key", "numeric_value", "collection_instant"],
    )


def lab_value_quantiles_approx(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Exact value count and approximate median and 90th percentile per lab component.

    Copies of a result are merged first (one row per lab_result_key, a
    shuffle of three narrow columns); the percentiles then come from a
    mergeable quantile sketch with rank error n/1000.
    """
    vals = live(src.lab_results).where(F.col("numeric_value").isNotNull())
    one_per_result = vals.groupBy("lab_component_key", "lab_result_key").agg(
        F.max("numeric_value").alias("v")
    )
    q = F.percentile_approx(F.col("v").cast("double"), [0.5, 0.9], 1000)
    return one_per_result.groupBy("lab_component_key").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("q")
    ).select("lab_component_key", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))



def lab_unit_review(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Per screening analyte and recorded unit: result counts and value ranges.

    The scores compare each analyte's latest value with fixed thresholds and
    never convert units, so a site checks here which units its feed carries.
    Live rows over the whole table; copies of a result count once (a first
    aggregate per result key), then one aggregate per (analyte, unit) whose
    median is a mergeable quantile sketch. Patients are counted beside it: in
    the same aggregate, each patient would have a sketch of their own, all
    merged in one task. ``n_in_window`` counts the results inside the
    [I-3m, I) window that the scores read.
    """
    lo3, _ = key_window(cfg.as_of, 3, None)
    in_win = in_window("prioritized_date_key", lo3, key_of(cfg.as_of), hi_closed=False)
    labeled = live(src.lab_results).select(
        "lab_result_key", "patient_durable_key", "numeric_value",
        lab_analyte().alias("analyte"),
        norm_empty("unit").alias("unit"),
        F.coalesce(in_win, F.lit(False)).alias("in_window"),
    ).where(F.col("analyte").isNotNull())
    per_result = labeled.groupBy("analyte", "unit", "lab_result_key").agg(
        F.max("patient_durable_key").alias("patient_durable_key"),
        F.max("numeric_value").alias("v"),
        F.max("in_window").alias("in_window"),
    )
    v = F.col("v")
    patients = per_result.select("analyte", "unit", "patient_durable_key").distinct()
    patients = patients.groupBy("analyte", "unit").agg(F.count("patient_durable_key").alias("n_patients"))
    return per_result.groupBy("analyte", "unit").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count(v).alias("n_values"),
        F.count_if("in_window").alias("n_in_window"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.percentile_approx(v.cast("double"), 0.5, 10000).alias("p50_value"),
    ).join(patients, ["analyte", "unit"]).select(
        "analyte", "unit",
        *[F.col(c).cast("long").alias(c) for c in ("n_results", "n_patients", "n_values", "n_in_window")],
        "min_value", "max_value", "p50_value",
    )

def collection_date(c="prioritized_date_key"):
    return decode_date_key(c)
