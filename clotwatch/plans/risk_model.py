"""A site's own clot risk: learned from its past plans, applied to its upcoming ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.scoring import MISSING
from clotwatch.operators.logistic import chance, log_odds
from clotwatch.plans import cohort, history, outcomes, report
from clotwatch.sources.reader import Sources
from clotwatch.sources.sinks import reuse_stage

#: What the risk rests on: an earlier acute clot, and the parts of the EHR-CAT score that are known before treatment.
PREDICTORS = ["earlier_clot", *[c for c in report.EHR_CAT_PARTS if c not in ("vte_hx_score", "endo_score")]]
FOLDS = 5


def site_vte_risk_model(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Chance of an acute clot within six months of the start, for past plans (with their outcome) and upcoming ones.

    Past plans are those whose six months are over. Each plan is judged by what
    was known on its start day, upcoming ones by what is known on the run date.
    """
    over = F.add_months("treatment_start_date", outcomes.OUTCOME_MONTHS) <= F.lit(cfg.as_of)
    past = outcomes.vte_after_treatment_start(src, cfg).where(over).select(
        "treatment_plan_key", "patient_durable_key", F.lit(0).alias("upcoming"), F.col("treatment_start_date").alias("known_on"),
        "earlier_clot", F.col("vte_date").isNotNull().cast("int").alias("clot"),
    )
    coming = cohort.future_plan_cohort(src, cfg).join(outcomes.acute_clots(src), "patient_durable_key", "left").select(
        "treatment_plan_key", "patient_durable_key", F.lit(1).alias("upcoming"), F.col("index_date").alias("known_on"),
        outcomes.clot_by("index_date").alias("earlier_clot"), F.lit(None).cast("int").alias("clot"),
    )
    # A plan that was begun and has days to come is in both roles.
    plans = past.unionByName(coming).withColumn("role", F.struct("treatment_plan_key", "upcoming"))
    known = history.features_at_start(src, plans, cfg, by="role", date="known_on")
    # The regimen is ordered with the plan, often after its start, so it is left out.
    known = known.withColumns({f"has_{t}": F.lit(None).cast("int") for t in ("chemo", "endo", "target", "immune")})
    return with_risks(report.with_score_parts(known))


def with_risks(plans: DataFrame) -> DataFrame:
    """Past and upcoming plans with their risk, learned from the past ones.

    A past plan's risk comes from a model that has seen none of its patient's
    plans: patients are dealt over folds, and each fold is rated by what the
    others teach. Upcoming plans are rated by all past ones. A predictor that is
    missing counts as absent. Predictors have few values, so the models are
    fitted to counts per combination, however many plans there are.
    """
    inputs = [F.when(F.col(c) == MISSING, 0).otherwise(F.coalesce(c, F.lit(0))).alias(c) for c in PREDICTORS]
    fold = F.pmod(F.xxhash64("patient_durable_key"), F.lit(FOLDS)).alias("fold")
    plans = reuse_stage(
        plans.select("treatment_plan_key", "upcoming", "patient_durable_key", "clot", fold, *inputs), "risk_inputs"
    )
    past = plans.where("upcoming = 0").groupBy("fold", "clot", *PREDICTORS).agg(F.count("*").alias("n_plans"))
    past = reuse_stage(past, "risk_patterns")
    odds = log_odds(past, PREDICTORS, "clot", "n_plans")
    unseen = F.coalesce(*[
        F.when(F.col("fold") == f, log_odds(past.where(F.col("fold") != f), PREDICTORS, "clot", "n_plans")) for f in range(FOLDS)
    ])
    return plans.select(
        "treatment_plan_key", "upcoming", "patient_durable_key", "clot",
        chance(F.when(F.col("upcoming") == 1, odds).otherwise(unseen)).alias("risk"),
    )
