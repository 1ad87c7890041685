"""Staging stage: cleaned stage rows and the stage used for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clotwatch.config import ScreeningConfig
from clotwatch.functions.dates import decode_date_key, midnight, shift_months
from clotwatch.functions.text import map_lookup, norm
from clotwatch.sources.reader import Sources, live

# Stage groups that carry no stage.
UNKNOWN_STAGES = ["STAGE UNKNOWN", "NO STAGE RECOMMENDED"]
UNSPECIFIED_SUFFIX = "UNSPECIFIED"
# General stage -> ordinal.
GENERAL_STAGE = {"I": 1, "II": 2, "III": 3, "IV": 4}


def stage_events(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Live staging rows with a stage group, the ordinal stage and the row's time."""
    return staged_rows(live(src.staging))


def staged_rows(st: DataFrame) -> DataFrame:
    """Staging rows that name a stage, with the ordinal stage and the row's time."""
    group = norm("stage_group")
    st = st.where(group.isNotNull() & ~group.isin(UNKNOWN_STAGES) & ~group.endswith(UNSPECIFIED_SUFFIX))
    stage = map_lookup(norm("stage_group_general"), {k: str(v) for k, v in GENERAL_STAGE.items()}).cast("int")
    return st.select(
        "patient_durable_key",
        "stage_group",
        stage.alias("stage"),
        F.coalesce(F.col("stage_edit_instant"), midnight(decode_date_key("stage_date_key"))).alias("stage_time"),
    )


def stage_features(src: Sources, cfg: ScreeningConfig = ScreeningConfig()) -> DataFrame:
    """Earliest stage 4 at any time; failing that, the highest stage in [I-6m, I+6m], earliest first.

    One aggregate per patient: the stage-4 minimum and a min_by over
    (stage descending, time ascending) restricted to the window.
    """
    ev = stage_events(src, cfg)
    lo = F.lit(shift_months(cfg.as_of, -6)).cast("timestamp_ntz")
    hi = F.lit(shift_months(cfg.as_of, 6)).cast("timestamp_ntz")
    t = F.col("stage_time")
    in_win = (t >= lo) & (t <= hi)
    # NULL stages sort after every real stage when minimizing -stage.
    rank = F.coalesce(-F.col("stage"), F.lit(0))
    agg = ev.groupBy("patient_durable_key").agg(
        F.max(F.when(F.col("stage") == 4, 1)).alias("has4"),
        F.min(F.when(F.col("stage") == 4, t)).alias("t4"),
        F.min_by(F.struct("stage", "stage_time"), F.when(in_win, F.struct(rank, t))).alias("w"),
    )
    chosen = agg.select(
        "patient_durable_key",
        F.when(F.col("has4") == 1, F.lit(4)).otherwise(F.col("w.stage")).alias("recorded_stage"),
        F.when(F.col("has4") == 1, F.col("t4")).otherwise(F.col("w.stage_time")).alias("t"),
        ((F.col("has4") == 1) | F.col("w").isNotNull()).alias("found"),
    )
    return chosen.where("found").select(
        "patient_durable_key", F.col("recorded_stage").cast("int"), F.to_date("t").alias("recorded_stage_date")
    )
