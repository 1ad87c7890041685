"""Plans to cohort: status flags, plan numbering, index date and cycle-1 orders.

The first-day status test runs on each plan's own ``cycle_days`` array with
higher-order functions, so it needs no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, encode_date_key, is_real_key, midnight
from clotwatch.sources.reader import Sources, live

PAST_STATUSES = ["STARTED", "COMPLETED"]
FUTURE_STATUS = "PLANNED"
ONCOLOGY_EPISODE = "ONCOLOGY TREATMENT"
NON_MALIGNANT = "NON-MALIGNANT"


def _first_days() -> Column:
    """The plan's first-day entries: day 0 or 1 of its start cycle, by its numbering flag."""
    first_day = (
        F.when(F.col("day_numbering_starts_at_zero") == 1, 0)
        .when(F.col("day_numbering_starts_at_zero") == 0, 1)
    )
    return F.filter(
        "cycle_days",
        lambda d: F.coalesce(
            (d["cycle_number"] == F.col("start_cycle_number")) & (d["day_number"] == first_day),
            F.lit(False),
        ),
    )


def with_status_flags(plans: DataFrame, as_of) -> DataFrame:
    """Add is_past / is_future (0/1) and has_first_day from the first-day statuses."""
    days = _first_days()
    past = F.exists(
        days,
        lambda d: F.coalesce(
            F.upper(d["cycle_status"]).isin(PAST_STATUSES) & F.upper(d["day_status"]).isin(PAST_STATUSES),
            F.lit(False),
        ),
    )
    planned = F.exists(
        days,
        lambda d: F.coalesce(
            (F.upper(d["cycle_status"]) == FUTURE_STATUS) | (F.upper(d["day_status"]) == FUTURE_STATUS),
            F.lit(False),
        ),
    )
    not_discontinued = F.col("discontinued_date").isNull() | (F.col("discontinued_date") > F.lit(as_of))
    return plans.withColumns(
        {
            "has_first_day": F.coalesce(F.size(days) > 0, F.lit(False)),
            "is_past": F.when(F.coalesce(past, F.lit(False)), 1).otherwise(0),
            "is_future": F.when(F.coalesce(planned, F.lit(False)) & not_discontinued, 1).otherwise(0),
        }
    )


def plan_status_flags(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Past and/or future flags of each live plan that has a first-day entry."""
    plans = live(src.treatment_plans)
    return (
        with_status_flags(plans, cfg.as_of)
        .where("has_first_day")
        .select("treatment_plan_key", "is_past", "is_future")
    )


def number_plans(plans: DataFrame) -> DataFrame:
    """plan_num by plan_start_date (NULL first) then key, and the previous plan's date.

    A window per patient; a patient has a handful of plans, so the partition
    stays small whatever the table size.
    """
    w = Window.partitionBy("patient_durable_key").orderBy(
        F.col("plan_start_date").asc_nulls_first(), F.col("treatment_plan_key").asc()
    )
    return plans.withColumns(
        {
            "plan_num": F.row_number().over(w),
            "prev_plan_date": F.lag("plan_start_date").over(w),
        }
    )


def plan_sequence_numbers(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Every live plan numbered within its patient, with the previous plan's date."""
    plans = live(src.treatment_plans).select("patient_durable_key", "treatment_plan_key", "plan_start_date")
    return number_plans(plans).select("patient_durable_key", "treatment_plan_key", "plan_num", "prev_plan_date")


def current_patients(src: Sources) -> DataFrame:
    """One current patient row per durable key (greatest patient_key among current rows)."""
    pts = src.patients.where(F.col("is_current") == 1)
    return pts.groupBy("patient_durable_key").agg(
        F.max_by("patient_external_id", "patient_key").alias("patient_external_id")
    )


def _day_one_entries(plans: DataFrame) -> DataFrame:
    """(plan, cycle_day_key) of day 1 of each plan's start cycle."""
    return plans.select(
        "treatment_plan_key",
        F.explode(
            F.filter(
                "cycle_days",
                lambda d: (d["cycle_number"] == F.col("start_cycle_number")) & (d["day_number"] == 1),
            )
        ).alias("d"),
    ).select("treatment_plan_key", F.col("d.cycle_day_key").alias("cycle_day_key"))


def first_chemo_orders(src: Sources, plans: DataFrame) -> DataFrame:
    """Per plan, the first chemotherapy medication order on day 1 of the start cycle.

    First by start key, then order key; only real (non-sentinel) start keys.
    """
    orders = live(src.med_orders).where(
        (F.upper("order_type") == "MEDICATIONS")
        & F.upper("order_category").contains("CHEMO")
        & is_real_key("start_date_key")
    )
    on_day_one = orders.join(_day_one_entries(plans), ["treatment_plan_key", "cycle_day_key"], "inner")
    return on_day_one.groupBy("treatment_plan_key").agg(
        F.min_by("start_date_key", F.struct("start_date_key", "med_order_key")).alias("first_order_key")
    )


PLAN_COLUMNS = [
    "patient_durable_key",
    "treatment_plan_key",
    "plan_external_id",
    "plan_provider_durable_key",
    "display_name",
    "status",
    "plan_start_date",
    "treatment_start_date",
    "created_on_date",
    "discontinued_date",
    "discontinue_reason",
    "start_cycle_number",
    "day_numbering_starts_at_zero",
    "creation_instant",
    "last_updated_instant",
    "cycle_days",
]


def oncology_plans(src: Sources) -> DataFrame:
    """Live cancer treatment plans, without those named as non-malignant."""
    return live(src.treatment_plans).where(
        (F.col("episode_type") == ONCOLOGY_EPISODE)
        & F.col("display_name").isNotNull()
        & ~F.upper("display_name").contains(NON_MALIGNANT)
    )


def plan_cohort(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """The cohort spine: one row per upcoming oncology plan, with its index date.

    Plans are numbered over past and future oncology plans first, and only
    then reduced to future plans whose start (first chemo order, else the
    scheduled treatment date) lies after the run date.
    """
    as_of = cfg.as_of
    plans = oncology_plans(src).select(*PLAN_COLUMNS)
    patients = current_patients(src)
    plans = with_status_flags(plans, as_of).where((F.col("is_past") == 1) | (F.col("is_future") == 1))
    plans = plans.join(patients, "patient_durable_key", "inner")
    numbered = number_plans(plans).where(F.col("is_future") == 1)
    first = first_chemo_orders(src, numbered)
    order_start = decode_date_key("first_order_key")
    return (
        numbered.join(first, "treatment_plan_key", "left")
        .withColumn("treatment_order_start_date", order_start)
        .where(F.coalesce(F.col("treatment_order_start_date"), F.col("treatment_start_date")) > F.lit(as_of))
        .withColumn("index_date", F.lit(as_of))
        .withColumn("plan_date", F.col("plan_start_date"))
    )


def future_plan_cohort(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Cohort spine columns: patient, plan, plan number, dates and index date."""
    return plan_cohort(src, cfg).select(
        "patient_durable_key",
        "treatment_plan_key",
        F.col("plan_num").cast("int"),
        "prev_plan_date",
        "plan_date",
        "treatment_order_start_date",
        "index_date",
    )


def plan_cycle1_orders(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Medication orders on cycle 1 of their plan, with the ordered drug's upper-case name."""
    plans = live(src.treatment_plans)
    cycle1 = plans.select(
        "treatment_plan_key",
        F.explode(F.filter("cycle_days", lambda d: d["cycle_number"] == 1)).alias("d"),
    ).select("treatment_plan_key", F.col("d.cycle_day_key").alias("cycle_day_key")).distinct()
    orders = live(src.med_orders).where(F.upper("order_type") == "MEDICATIONS")
    meds = src.medications.select("medication_key", "name")
    return (
        orders.join(cycle1, ["treatment_plan_key", "cycle_day_key"], "left_semi")
        .join(meds, "medication_key", "inner")
        .select(
            "treatment_plan_key",
            "med_order_key",
            "medication_key",
            F.upper("name").alias("drug_name"),
            decode_date_key("start_date_key").alias("start_date"),
            "start_date_key",
            "patient_durable_key",
            "name",
        )
    )


# Month offsets of the feature windows around the index date.
WINDOW_MONTHS = {"m12": -12, "m6": -6, "m3": -3, "p3": 3, "p6": 6}


def plan_windows(cohort_rows: DataFrame, index: str = "index_date") -> DataFrame:
    """Add each row's window bounds around its own index date.

    For every offset in WINDOW_MONTHS a date (``<name>_date``, calendar months
    with month-end clamping) and its yyyyMMdd key (``<name>_key``); the next
    day and its key; and the index day's timestamp bounds [day_start, day_end).
    Bounds are column expressions, so rows with different index dates each
    get their own windows without a join.
    """
    i = F.col(index)
    cols = {}
    for name, months in WINDOW_MONTHS.items():
        cols[f"{name}_date"] = F.add_months(i, months)
        cols[f"{name}_key"] = encode_date_key(F.add_months(i, months))
    cols["next_day_date"] = F.date_add(i, 1)
    cols["next_day_key"] = encode_date_key(F.date_add(i, 1))
    cols["index_key"] = encode_date_key(i)
    cols["day_start"] = midnight(i)
    cols["day_end"] = midnight(F.date_add(i, 1))
    return cohort_rows.withColumns(cols)


def plan_index_windows(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Per upcoming plan: the index date and the window bounds every feature uses."""
    spine = plan_cohort(src, cfg).select("patient_durable_key", "treatment_plan_key", "index_date")
    return plan_windows(spine)
