"""Patient version at the index date, demographic features and plan providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.text import map_lookup, norm_empty
from clotwatch.operators.aggregate import top_one_per_group
from clotwatch.operators.rules import classify_first_match
from clotwatch.operators.temporal import point_in_time
from clotwatch.sources.reader import Sources, live

# Recognized race values (normalized) and the label each becomes; the last
# entry matches any value containing the text.
RACE_LABELS = [
    ("BLACK OR AFRICAN AMERICAN", "Black or African American"),
    ("WHITE OR CAUCASIAN", "White"),
    ("ASIAN", "Asian"),
    ("AMERICAN INDIAN OR ALASKA NATIVE", "American Indian or Alaska Native"),
]
PACIFIC_ISLANDER = ("PACIFIC ISLANDER", "Native Hawaiian or Other Pacific Islander")

# Ethnicity values (normalized) read as hispanic and as non-hispanic.
HISPANIC_ETHNICITIES = [
    "CUBAN",
    "HISPANIC/LATINO- ALL OTHER",
    "MEXICAN OR CHICANO",
    "OTHER HISPANIC, LATINO OR SPANISH ORIGIN",
    "PUERTO RICAN",
]
NON_HISPANIC_ETHNICITIES = ["BLACK/AFRICAN AMERICAN", "NOT HISPANIC/LATINO"]
SPANISH = "SPANISH"

# Race labels that lower the EHR-CAT score.
ASIAN_OR_PACIFIC = ["Asian", "Native Hawaiian or Other Pacific Islander"]

PATIENT_COLUMNS = [
    "patient_key",
    "name",
    "primary_mrn",
    "birth_date",
    "sex",
    "first_race",
    "second_race",
    "ethnicity",
    "country_of_origin",
    "preferred_language",
]


def patient_at_index(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """The current patient version valid on the index date, one per patient.

    Ties go to the latest start, then the latest end (NULL lowest), then the
    greatest patient_key. An aggregate, so overlapping versions never need a
    window over the whole patient table.
    """
    valid = point_in_time(
        src.patients.where(F.col("is_current") == 1), cfg.as_of, "start_date", "end_date"
    )
    return top_one_per_group(
        valid,
        ["patient_durable_key"],
        [F.col("start_date"), F.col("end_date"), F.col("patient_key")],
        PATIENT_COLUMNS,
    )


def _race(c) -> F.Column:
    v = norm_empty(c)
    rules = [(label, v == value) for value, label in RACE_LABELS]
    rules.append((PACIFIC_ISLANDER[1], v.contains(PACIFIC_ISLANDER[0])))
    return classify_first_match(rules)


def demographic_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Age, sex, cleaned race and ethnicity of each patient at the index date.

    Age is the difference of calendar years (the birthday is ignored). Race is
    the first hit among first race, second race, the country lookup, the
    language lookup and 'Other'. The lookups are literal maps from the config.
    """
    return described(patient_at_index(src, cfg), F.lit(cfg.as_of), cfg)


def described(pts: DataFrame, at: Column, cfg: ScreeningConfig, key: str = "patient_durable_key") -> DataFrame:
    """The demographic features of patient versions on the date ``at``, under their key column."""
    country_race = map_lookup(norm_empty("country_of_origin"), dict(cfg.country_race))
    language_race = map_lookup(norm_empty("preferred_language"), dict(cfg.language_race))
    ethnicity = norm_empty("ethnicity")
    clean_ethnicity = (
        F.when(ethnicity.isin(HISPANIC_ETHNICITIES), "hispanic")
        .when(ethnicity.isin(NON_HISPANIC_ETHNICITIES), "non-hispanic")
        .when(language_race == "Asian", "non-hispanic")
        .when(norm_empty("preferred_language") == SPANISH, "hispanic")
        .otherwise("Unknown")
    )
    return pts.select(
        key,
        F.col("name").alias("patient_name"),
        F.col("primary_mrn").alias("patient_mrn"),
        (F.year(at) - F.year("birth_date")).cast("int").alias("age"),
        "sex",
        F.coalesce(_race("first_race"), _race("second_race"), country_race, language_race, F.lit("Other")).alias(
            "clean_race"
        ),
        clean_ethnicity.alias("clean_ethnicity"),
    )


def provider_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Per live plan: its current provider's name, email and site group.

    Several current rows resolve to the greatest provider_key; an unmapped
    location becomes 'other'; a plan without a current provider has NULLs.
    """
    plans = live(src.treatment_plans).select("treatment_plan_key", "plan_provider_durable_key")
    current = top_one_per_group(
        src.providers.where(F.col("is_current") == 1),
        ["provider_durable_key"],
        [F.col("provider_key")],
        ["name", "email", "primary_location"],
    )
    group = map_lookup(norm_empty("primary_location"), dict(cfg.location_group), default="other")
    return plans.join(
        current, plans.plan_provider_durable_key == current.provider_durable_key, "left"
    ).select(
        "treatment_plan_key",
        F.col("name").alias("provider_name"),
        F.col("email").alias("provider_email"),
        F.when(F.col("provider_durable_key").isNotNull(), group).alias("provider_location"),
    )


def normalized_demographic_values(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Patient-version counts per normalized country of origin and preferred language."""
    pts = src.patients
    both = pts.select(
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("field"), norm_empty("country_of_origin").alias("value")),
                F.struct(F.lit("language").alias("field"), norm_empty("preferred_language").alias("value")),
            )
        ).alias("fv")
    ).select("fv.*")
    return both.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def patient_current_version_check(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Patients whose number of current versions is not exactly one."""
    return (
        src.patients.groupBy("patient_durable_key")
        .agg(
            F.count_if(F.col("is_current") == 1).cast("long").alias("n_current"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .where(F.col("n_current") != 1)
    )


def patient_version_overlaps(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Pairs of versions of one patient whose [start, end] intervals share a day.

    Versions are bucketed by the calendar years they cover and joined on
    (patient, year): a pair is compared only within the years both cover, and
    it is kept only in the year its overlap starts, so no pair is emitted twice.
    """
    pts = src.patients.where(F.col("start_date").isNotNull()).select(
        "patient_durable_key", "patient_key", "start_date", "end_date"
    )
    # An overlap always starts on one of the two starts, so no bucket after the
    # last start year is ever needed; far-future ends are capped there.
    last_year = pts.agg(F.max(F.year("start_date")).alias("y")).first()["y"] or 0
    cap = F.lit(last_year)
    years = pts.withColumn(
        "year",
        F.explode(
            F.sequence(
                F.year("start_date"),
                F.greatest(F.year("start_date"), F.least(F.coalesce(F.year("end_date"), cap), cap)),
            )
        ),
    )
    a = years.alias("a")
    b = years.alias("b")
    overlap_start = F.greatest(F.col("a.start_date"), F.col("b.start_date"))
    a_end, b_end = F.col("a.end_date"), F.col("b.end_date")
    overlap_end = F.when(a_end.isNull(), b_end).when(b_end.isNull(), a_end).otherwise(F.least(a_end, b_end))
    pairs = a.join(
        b,
        (F.col("a.patient_durable_key") == F.col("b.patient_durable_key"))
        & (F.col("a.year") == F.col("b.year"))
        & (F.col("a.patient_key") < F.col("b.patient_key")),
        "inner",
    ).where(
        (overlap_end.isNull() | (overlap_start <= overlap_end)) & (F.year(overlap_start) == F.col("a.year"))
    )
    return pairs.select(
        F.col("a.patient_durable_key").alias("patient_durable_key"),
        F.col("a.patient_key").alias("patient_key_a"),
        F.col("b.patient_key").alias("patient_key_b"),
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
    )
