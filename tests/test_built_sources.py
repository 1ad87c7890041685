"""Jobs over small source tables that the tests build: one patient worked out by hand, late labs, faulty files."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from clotwatch import queries
from clotwatch.config import ScreeningConfig
from clotwatch.sources.reader import read_table
from clotwatch.sources.schemas import COLUMNS, SCHEMAS, TABLES
from clotwatch.streaming.lab_latest import compact, latest_results, run_lab_latest_stream

DAY = date(2026, 3, 18)


def rows_of(spark, table: str, rows: list[dict]):
    """Rows of one source: columns not given are NULL, and rows are live."""
    names = [c for c, _ in COLUMNS[table]]
    filled = [{"count": 1, **row} for row in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in filled], SCHEMAS[table]).coalesce(1)


def write_sources(spark, folder, **tables: list[dict]) -> str:
    for table in TABLES:
        rows_of(spark, table, tables.get(table, [])).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def _diagnosis(code: str, start: int, kind: str = "Encounter Diagnosis", end: int | None = None) -> dict:
    return {"patient_durable_key": 1, "diagnosis_key": 1, "code_set": "ICD-10-CM", "code": code, "type": kind,
            "start_date_key": start, "end_date_key": end}


def _lab(key: int, loinc: str, value: str, day: int = 20260317) -> dict:
    return {"lab_result_key": key, "patient_durable_key": 1, "lab_component_key": key, "loinc_code": loinc,
            "prioritized_date_key": day, "collection_instant": datetime.strptime(str(day), "%Y%m%d"),
            "numeric_value": Decimal(value)}


def _vital(key: int, kind: str, value: str) -> dict:
    return {"flowsheet_value_key": key, "patient_durable_key": 1, "value_type": kind, "date_key": 20260310,
            "taken_instant": datetime(2026, 3, 10, 9), "numeric_value": Decimal(value)}


def _plan(key: int, day: date, status: str) -> dict:
    return {"treatment_plan_key": key, "patient_durable_key": 1, "plan_provider_durable_key": 5,
            "episode_type": "ONCOLOGY TREATMENT", "display_name": "Made-up plan", "plan_start_date": day,
            "treatment_start_date": day, "start_cycle_number": 1, "day_numbering_starts_at_zero": 0,
            "cycle_days": [(key * 10, 1, 1, status, status)]}


# An invented patient; every expected value below is worked out by hand.
PATIENT = {
    "patients": [{"patient_key": 1, "patient_durable_key": 1, "is_current": 1, "start_date": date(2020, 1, 1),
                  "birth_date": date(1960, 12, 31), "sex": "Female", "country_of_origin": " vietnam ",
                  "preferred_language": "Vietnamese"}],
    "providers": [{"provider_key": 5, "provider_durable_key": 5, "is_current": 1, "primary_location": " north "}],
    "medications": [
        {"medication_key": 1, "name": "GEMCITABINE 1 G IV", "simple_generic_name": "gemcitabine"},
        {"medication_key": 2, "name": "ATORVASTATIN", "simple_generic_name": "atorvastatin",
         "therapeutic_class": "Cardiovascular"},
    ],
    "treatment_plans": [_plan(10, date(2025, 1, 10), "Completed"), _plan(11, date(2026, 3, 20), "Planned")],
    "med_orders": [
        {"med_order_key": 1, "patient_durable_key": 1, "medication_key": 1, "components": [1], "treatment_plan_key": 11,
         "cycle_day_key": 110, "order_type": "Medications", "order_category": "Chemotherapy",
         "start_date_key": 20260326},
        {"med_order_key": 2, "patient_durable_key": 1, "medication_key": 2, "components": [2], "mode": "Outpatient",
         "order_type": "Medications", "start_date_key": 20250601},
    ],
    "diagnosis_events": [
        _diagnosis("C34.90", 20260105), _diagnosis("C25.0", 20260201), _diagnosis("C25.0", 20260301),
        _diagnosis("C78.7", 20260210), _diagnosis("Z86.718", 20200501, "Medical History", -1),
    ],
    "lab_results": [
        _lab(1, "6690-2", "11.0"), _lab(2, "718-7", "9.9"), _lab(3, "777-3", "350"),
        _lab(4, "777-3", "100", 20260318), _lab(5, "1742-6", "30"), _lab(6, "2160-0", "1.0"),
    ],
    "vitals": [_vital(1, "PATIENT WEIGHT", "2400"), _vital(2, "PATIENT HEIGHT", "64")],
    "encounters": [{"encounter_key": 1, "patient_durable_key": 1, "type": "Hospital Encounter", "date_key": 20260110,
                    "admission_date_key": 20260110, "discharge_date_key": 20260113,
                    "length_of_stay_days": Decimal("3")}],
}
EXPECTED = {
    "TreatmentPlanKey": 11, "PlanNum": 2, "PrevScheduledPlanDate": date(2025, 1, 10), "IndexDate": DAY,
    "TreatmentOrderStartDate": date(2026, 3, 26), "HasChemo": 1, "EndoScore": 0, "Age": 66, "CleanRace": "Asian",
    "CleanEthnicity": "non-hispanic", "RaceScore": -1, "ProviderLocation": "Northern sites",
    "CancerType": "gi_pancreas", "CancerKhoranaScore": 2, "CancerEhrCatScore": 3,
    "MetastaticICDDate": date(2026, 2, 10), "StageScore": 1, "VteHxScore": 1, "ParalysisHxScore": 0, "WBCScore": 0,
    "HgbScore": 1, "PltScore": 1, "BMIScore": 0, "ExcAltAst": 99, "ExcEGFR": 0, "HospHxScore": 1, "IpStatin": 0,
    "OpStatin": 1, "ExcStatin": 1, "ExcAC": 0, "ExcCancer": 0, "KhoranaScore": 4, "EhrCatScore": 7,
    "KhoranaMissingCount": 0, "EhrCatMissingCount": 0,
}
SITE = ScreeningConfig(as_of=DAY, country_race={"VIETNAM": "Asian"}, language_race={"VIETNAMESE": "Asian"},
                       location_group={"NORTH": "Northern sites"}, link_base="https://site.example/?")


def test_lab_stream_over_several_batches_and_a_restart(spark, tmp_path):
    source, table = f"{tmp_path}/lab_results.parquet", f"{tmp_path}/latest"

    def deliver(*rows):
        rows_of(spark, "lab_results", list(rows)).write.mode("append").parquet(source)

    def stream(checkpoint="first"):
        found = run_lab_latest_stream(spark, source, table, f"{tmp_path}/{checkpoint}", max_files_per_trigger=1)
        return {r.lab_component_key: (r.lab_result_key, int(r.numeric_value)) for r in found.collect()}

    first = _lab(1, "777-3", "100", 20260301)
    deliver(first)
    deliver(first | {"lab_result_key": 2, "numeric_value": Decimal(90), "collection_instant": datetime(2026, 2, 1)})
    assert stream() == {1: (1, 100)}  # filed late, so older
    deliver(first, first | {"lab_result_key": 3, "numeric_value": Decimal(80)})  # again, and a tie on time
    deliver(_lab(9, "777-3", "5") | {"count": 0}, _lab(8, "777-3", "7"))
    want = {1: (3, 80), 8: (8, 7)}
    assert stream() == want
    assert stream("second") == want  # begun anew over the same table
    compact(spark, table, f"{tmp_path}/compact")
    assert latest_results(spark, f"{tmp_path}/compact").count() == 2


def test_lab_stream_reads_a_single_file(spark, tmp_path, data_dir):
    found = run_lab_latest_stream(
        spark, f"{data_dir}/sf0.001/lab_results.parquet", f"{tmp_path}/latest", f"{tmp_path}/checkpoint"
    )
    live = read_table(spark, f"{data_dir}/sf0.001", "lab_results").where("count = 1")
    assert found.count() == live.select("patient_durable_key", "lab_component_key").distinct().count()


def test_typed_load_fails_on_a_missing_column_and_a_wrong_type(spark, tmp_path):
    location = write_sources(spark, tmp_path / "short")
    rows = read_table(spark, location, "staging")
    rows.drop("stage_group").write.mode("overwrite").parquet(f"{tmp_path}/a/staging.parquet")
    with pytest.raises(ValueError, match="stage_group"):
        read_table(spark, f"{tmp_path}/a", "staging")
    rows_of(spark, "staging", [{"stage_group": "I"}]).withColumnRenamed("stage_date_key", "k").selectExpr(
        "*", "'soon' as stage_date_key"
    ).write.parquet(f"{tmp_path}/b/staging.parquet")
    with pytest.raises(Exception, match="(?i)stage_date_key|convert"):
        read_table(spark, f"{tmp_path}/b", "staging").collect()


def test_repeated_and_missing_keys_are_found(spark):
    from clotwatch.sources.validation import check_unique_key

    df = spark.createDataFrame([(1, "a", None), (1, None, "a"), (2, "b", "b"), (3, "c", "c"), (3, "c", "c"),
                                (None, "d", "d")], "k long, x string, y string")
    found = {r.key_value: (r.n_rows, r.n_distinct_rows) for r in check_unique_key(df, "k", "t").collect()}
    assert found == {1: (2, 2), 3: (2, 1), None: (1, 1)}
