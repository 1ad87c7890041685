"""For researchers: what preceded clots, how well the scores foretold them, and records without identities."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key
from clotwatch.functions.text import norm
from clotwatch.operators.statistics import concordance, incidence
from clotwatch.operators.temporal import real_key
from clotwatch.plans import cohort, exposure, history, outcomes, regimen, report
from clotwatch.sources.reader import Sources, live

LAB_NAMES = {"plt_value": "platelets", "wbc_value": "white_cells", "hgb_value": "hemoglobin"}


def plan_start_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Per begun cancer plan, the screening's features as they stood on its own start day."""
    plans = outcomes.vte_after_treatment_start(src, cfg)
    return history.features_at_start(src, plans, cfg).select(
        "treatment_plan_key", "patient_durable_key", "treatment_start_date", "earlier_clot", "age", "sex", "clean_race",
        "weight_kg", "height_cm", "bmi", "recorded_stage", "has_metastatic_icd", "paralysis_hx_date", "hosp_hx_date",
        "cancer_type", *[F.col(c).alias(name) for c, name in LAB_NAMES.items()],
    )


def risk_score_validation(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """How often clots followed each value of both risk scores, and how well each score told them apart.

    Begun plans are scored as of their own start. Plans without a primary
    cancer type then are left out, as in the report, and so are those without a
    clot whose six months are not over. One row per score (khorana, ehr_cat) and
    value: plans, plans with a clot, their share, the plans' mean number of
    missing inputs, and the score's concordance over all values.
    """
    plans = outcomes.vte_after_treatment_start(src, cfg)
    over = F.add_months("treatment_start_date", outcomes.OUTCOME_MONTHS) <= F.lit(cfg.as_of)
    plans = plans.where(over | F.col("vte_date").isNotNull()).withColumn("clot", F.col("vte_date").isNotNull().cast("int"))
    known = history.features_at_start(src, plans, cfg).where("cancer_type is not null")
    scored = report.with_totals(report.with_score_parts(known.join(regimen.regimen_features(src, cfg), "treatment_plan_key", "left")))
    values = F.array(*[
        F.struct(F.lit(s).alias("score_name"), F.col(f"{s}_score").alias("score"), F.col(f"{s}_missing_count").alias("missing"))
        for s in ("khorana", "ehr_cat")
    ])
    rows = scored.select("clot", F.explode(values).alias("v")).select("clot", "v.*")
    # Both parts follow from these few counts.
    counts = rows.groupBy("score_name", "score", "clot").agg(F.count("*").alias("plans"), F.sum("missing").alias("missing"))
    counts = history.reuse_stage(counts, "score_counts")
    overall = concordance(counts, ["score_name"], "score", "clot", weight="plans")
    clots = F.sum(F.when(F.col("clot") == 1, F.col("plans")).otherwise(0))
    return counts.groupBy("score_name", "score").agg(
        F.sum("plans").alias("n_plans"), clots.alias("n_clots"), (clots / F.sum("plans")).alias("clot_share"),
        (F.sum("missing") / F.sum("plans")).alias("mean_missing"),
    ).join(overall.select("score_name", "concordance"), "score_name")


def vte_incidence_by_statin_use(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Share of patients with a first acute clot by each day after treatment start, with and without a statin on that start."""
    plans = outcomes.vte_after_treatment_start(src, cfg)
    first = plans.groupBy("patient_durable_key").agg(
        F.min(F.struct("treatment_start_date", "treatment_plan_key", "earlier_clot", "observed_days", "vte_date")).alias("p")
    ).where("p.earlier_clot = 0").select("patient_durable_key", "p.*")
    takers = exposure.on_statin(src, first, "treatment_start_date", cfg).select("patient_durable_key", F.lit(1).alias("taken"))
    grouped = first.join(takers, "patient_durable_key", "left").select(
        F.coalesce("taken", F.lit(0)).alias("on_statin"), "observed_days", F.col("vte_date").isNotNull().cast("int").alias("clot")
    )
    return incidence(grouped, ["on_statin"], "observed_days", "clot").withColumnRenamed("events", "clots")


#: Events of the timeline: kind, table, code and date key.
EVENTS = [
    ("diagnosis", "diagnosis_events", "code", "start_date_key"),
    ("lab", "lab_results", "coalesce(loinc_code, component_name)", "prioritized_date_key"),
    ("vital", "vitals", "value_type", "date_key"),
    ("visit", "encounters", "type", "date_key"),
    ("stage", "staging", "stage_group", "stage_date_key"),
]


def pseudonym(key: Column, secret: str) -> Column:
    """A person's pseudonym: HMAC-SHA-256 of the key under the secret.

    Computed in Python, because a literal would show the secret in query plans
    and event logs. Meant for one row per person, not for every event.
    """
    if not secret:
        raise ValueError("pseudonym_secret is not set: pseudonyms could be worked out from the keys")

    @F.pandas_udf("string")
    def digest(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: hmac.new(secret.encode(), k.encode(), "sha256").hexdigest())

    return digest(key.cast("string"))


def research_event_timeline(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Treated patients' records as one event list, timed in days from first treatment, under pseudonyms.

    Fails unless the configuration brings a ``pseudonym_secret``.
    """
    treated = live(src.treatment_plans).where(F.col("episode_type") == cohort.ONCOLOGY_EPISODE)
    treated = treated.groupBy("patient_durable_key").agg(F.min("treatment_start_date").alias("day_0")).where("day_0 is not null")
    person = pseudonym(F.col("patient_durable_key"), cfg.pseudonym_secret)
    people = treated.where("patient_durable_key is not null").select("patient_durable_key", "day_0", person.alias("person"))
    events = None
    for kind, table, code, key in EVENTS:
        rows = live(src.table(table)).where(real_key(key)).distinct()
        measured = kind in ("lab", "vital")
        rows = rows.select(
            "patient_durable_key", F.lit(kind).alias("kind"), norm(F.expr(code)).alias("code"), decode_date_key(key).alias("date"),
            (F.col("numeric_value") if measured else F.lit(None)).cast("decimal(18,4)").alias("value"),
            (F.col("unit") if kind == "lab" else F.lit(None).cast("string")).alias("unit"),
        ).where("date < date'9999-01-01'")
        events = rows if events is None else events.unionByName(rows)
    return events.join(people, "patient_durable_key").select(
        "person", "kind", F.date_diff("date", "day_0").alias("day"), "code", "value", "unit"
    )
