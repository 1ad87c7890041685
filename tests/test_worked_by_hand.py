"""Medication exposure, therapies, exclusions and code labels of an invented patient, with values worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from clotwatch import queries
from clotwatch.sources.reader import PatientScopedSources, Sources
from test_built_sources import DAY, SITE, _diagnosis, _lab, _plan, write_sources

CLOTTING = {"therapeutic_class": "Anticoagulants"}
DRUGS = [
    {"medication_key": 1, "name": "HEPARIN DRIP", "simple_generic_name": "heparin", "pharmaceutical_subclass": "Heparins", **CLOTTING},
    {"medication_key": 2, "name": "ENOXAPARIN 40", "simple_generic_name": "enoxaparin low", "strength": "40 MG/0.4 ML",
     "pharmaceutical_subclass": "Low Molecular Weight Heparins", **CLOTTING},
    {"medication_key": 3, "name": "ENOXAPARIN 80", "simple_generic_name": "enoxaparin", "strength": "80 MG/0.8 ML",
     "pharmaceutical_subclass": "Low Molecular Weight Heparins", **CLOTTING},
    {"medication_key": 4, "name": "REGORAFENIB", "simple_generic_name": "regorafenib", "generic_name": "regorafenib 40 mg",
     "route": "Oral", "therapeutic_class": "Antineoplastics"},
    {"medication_key": 5, "name": "ROSUVASTATIN", "simple_generic_name": "rosuvastatin", "therapeutic_class": "Cardiovascular"},
    {"medication_key": 6, "name": "WARFARIN", "simple_generic_name": "warfarin", "pharmaceutical_subclass": "Coumarins", **CLOTTING},
    {"medication_key": 7, "name": "CITRATE", "simple_generic_name": "citrate",
     "pharmaceutical_subclass": "Anticoagulants - Citrate-Based", **CLOTTING},
]


def _order(key: int, drug: int, mode: str = "Inpatient", start: int = 20260301, **more) -> dict:
    return {"med_order_key": key, "patient_durable_key": 1, "medication_key": drug, "components": [drug], "mode": mode,
            "order_type": "Medications", "start_date_key": start, **more}


def _dose(order: int, day: int, unit: str = "mg", action: str = "Given") -> dict:
    return {"patient_durable_key": 1, "med_order_key": order, "administration_date_key": day, "dose_unit": unit,
            "administration_action": action}


def _event(drug: int, start: int, end: int | None = None, order: int | None = -1) -> dict:
    return {"patient_durable_key": 1, "medication_key": drug, "start_date_key": start, "end_date_key": end, "med_order_key": order}


@pytest.fixture(scope="module")
def treated(spark, tmp_path_factory) -> str:
    """A patient in hospital since the 15th, with drugs in all three settings."""
    stay = {"encounter_key": 1, "patient_durable_key": 1, "type": "Hospital Encounter", "admission_date_key": 20260315}
    return write_sources(
        spark, tmp_path_factory.mktemp("treated"), medications=DRUGS, encounters=[stay],
        med_orders=[
            *[_order(k, k) for k in range(1, 8)],
            _order(11, 6, "Outpatient", 20260201), _order(12, 6, " outpatient ", 20260210), _order(13, 1, "Outpatient"),
            _order(14, 4, "Outpatient", 20260220), _order(15, 5, "Outpatient", end_date_key=20260310), _order(16, 5, "Outpatient", is_pending=1),
        ],
        med_admins=[
            _dose(1, 20260316, "Units/hr"), _dose(1, 20260317, "Units"), _dose(2, 20260317), _dose(3, 20260316), _dose(3, 20260314),
            _dose(4, 20260317, action="New Bag"), _dose(5, 20260317, action="Held"), _dose(7, 20260317),
        ],
        med_events=[_event(5, 20250101), _event(5, 20260115, -1, None), _event(3, 20260102), _event(6, 20250101, 20260317), _event(4, 20260101, order=9)],
    )


def _only(rows) -> dict:
    (row,) = rows.collect()
    return {k: v for k, v in row.asDict().items() if v not in (None, 0)}


def test_inpatient_exposure(spark, treated):
    """Heparin counts by rate, low-molecular heparin above 40 mg, and nothing held or given before the stay."""
    assert _only(queries.inpatient_med_exposure(spark, treated, SITE)) == {
        "patient_durable_key": 1, "ac_count": 2, "ac_date": date(2026, 3, 16), "ac_names": "enoxaparin,heparin",
        "contraind_count": 1, "contraind_date": date(2026, 3, 17), "contraind_names": "regorafenib",
    }


def test_outpatient_exposure(spark, treated):
    """Warfarin twice; heparins, ended and pending orders do not count."""
    assert _only(queries.outpatient_med_exposure(spark, treated, SITE)) == {
        "patient_durable_key": 1, "ac_count": 2, "ac_date": date(2026, 2, 10), "ac_names": "warfarin",
        "contraind_count": 1, "contraind_date": date(2026, 2, 20), "contraind_names": "regorafenib",
    }


def test_reported_exposure(spark, treated):
    """Open reports count, those that ended or stand for an order do not."""
    assert _only(queries.reported_med_exposure(spark, treated, SITE)) == {
        "patient_durable_key": 1, "ac_count": 1, "ac_date": date(2026, 1, 2), "ac_names": "enoxaparin",
        "statin_count": 2, "statin_date": date(2026, 1, 15), "statin_names": "rosuvastatin",
    }


#: Drug names, and the agent and therapy class of each.
THERAPIES = {
    "Carboplatin 450 mg/45 mL": ("CARBOPLATIN", "chemo"), "LETROZOLE 2.5 MG": ("LETROZOLE", "endo"),
    "ado-trastuzumab emtansine": ("TRASTUZUMAB", "target"), "Fam-Trastuzumab deruxtecan": ("TRASTUZUMAB", "target"),
    "ziv-aflibercept": ("AFLIBERCEPT", "target"), "Y-90 ibritumomab": ("IBRITUMOMAB", "target"),
    "tositumomab-I131": ("TOSITUMOMAB", "target"), "Nivolumab": ("NIVOLUMAB", "immune-ici"),
    "tisagenlecleucel": ("TISAGENLECLEUCEL", "immune-cart"), "Interferon, alfa": ("INTERFERON", "immune-other"),
    "Aspirin 81 MG": ("ASPIRIN", None), "-odd": (None, None),
}


def test_therapies(spark, tmp_path):
    drugs = [{"medication_key": i, "name": name} for i, name in enumerate(THERAPIES)]
    first_cycle = {"treatment_plan_key": 11, "cycle_day_key": 110}
    orders = [_order(i, i, start=20260320 + i, **first_cycle) for i in range(len(THERAPIES))]
    folder = write_sources(spark, tmp_path, medications=drugs, med_orders=orders, treatment_plans=[_plan(11, DAY, "Planned")])
    found = queries.therapy_classification(spark, folder).collect()
    assert {r.name: (r.agent, r.therapy_class) for r in found} == THERAPIES
    assert _only(queries.regimen_features(spark, folder)) == {
        "treatment_plan_key": 11, "has_chemo": 1, "chemo_date": date(2026, 3, 20), "chemo_names": "Carboplatin 450 mg/45 mL",
        "has_endo": 1, "endo_date": date(2026, 3, 21), "endo_names": "LETROZOLE 2.5 MG", "has_target": 1,
        "target_date": date(2026, 3, 26),
        "target_names": "Fam-Trastuzumab deruxtecan,Y-90 ibritumomab,ado-trastuzumab emtansine,tositumomab-I131,ziv-aflibercept",
        # The last of the three immune lists, not all of them.
        "has_immune": 1, "immune_date": date(2026, 3, 29), "immune_names": "tisagenlecleucel",
    }


#: A code of each cancer type, and codes beside a type's borders.
CANCERS = {
    "C01": "head and neck", "C09.9": "head and neck", "C15.5": "gi_esophageal", "C16.0": "gi_gastric", "C17.0": "gi_intestinal",
    "C20": "gi_colorectal", "C21.0": "gi_anal", "C22.0": "gi_liver", "C22.1": "gi_cholangio and gallbladder",
    "C25.9": "gi_pancreas", "C34.11": "lung", "C49.A0": "sarcoma_gist", "C49.9": "sarcoma_soft tissue", "C46.0": "sarcoma_kaposi",
    "C43.9": "melanoma", "C50.911": "breast", "C51.9": "gyn_vulvar", "C52": "gyn_vaginal", "C53.9": "gyn_cervical",
    "C54.1": "gyn_uterine", "C57.00": "gyn_ovarian", "C57.7": None, "C60.9": "gu_penile", "C62.90": "gu_testicular",
    "C64.9": "gu_kidney", "C66.9": "gu_urothelial", "C67.9": "gu_bladder", "C71.9": "cns", "C74.90": "endocrine",
    "C81.90": "lymphoma_hodgkin", "C82.00": "lymphoma_follicular", "C91.10": "lymphoma_cll/sll", "C83.10": "lymphoma_mantle",
    "C83.50": "lymphoma_lymphoblastic", "C91.A0": "lymphoma_burkitt", "C90.00": "myeloma", "C91.00": "leukemia_all",
    "C92.10": "mpn_cml", "D47.02": "mpn_mast", "D45": "mpn_pv", "D47.3": "mpn_et", "D47.4": "mpn_pmf", "D46.9": "mds",
    "C44.90": None, "C78.7": None, "E11.9": None,
}


def test_cancer_types(spark, tmp_path):
    folder = write_sources(spark, tmp_path, diagnosis_events=[_diagnosis(c, 20260105) for c in CANCERS])
    assert {r.code: r.cancer_type for r in queries.diagnosis_classification(spark, folder).collect()} == CANCERS


def test_labs_are_found_by_name(spark, tmp_path):
    """Without a LOINC code, procedure and component names decide together."""
    names = [("CBC with diff", "PLT count", "1"), ("CBC", "White Blood Cell Count", "2"), ("cbc", " hemoglobin ", "3"),
             ("Liver Profile", "ALT", "4"), ("Hepatic Function Panel", "AST", "5"), ("Basic Metabolic Panel", "Creatinine", "6"),
             ("Urine", "Creatinine", "7"), ("CBC", "Glucose", "8")]
    labs = [_lab(i, None, v) | {"procedure_name": p, "component_name": c} for i, (p, c, v) in enumerate(names)]
    (row,) = queries.latest_labs(spark, write_sources(spark, tmp_path, lab_results=labs), SITE).collect()
    assert [row[f"{a}_value"] for a in ("plt", "wbc", "hgb", "alt", "ast", "cr")] == [Decimal(i) for i in range(1, 7)]


def test_heavy_patient_is_split_when_both_sides_are_shuffled(spark, data_dir, tmp_path):
    """One patient holds a tenth of all labs; read by several tasks, Spark deals that patient's rows over several again."""
    for table in ("lab_results", "treatment_plans"):
        spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").repartition(12).write.parquet(f"{tmp_path}/{table}.parquet")
    skew = "spark.sql.adaptive.skewJoin.skewedPartition"
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        f"{skew}ThresholdInBytes": "32k", f"{skew}Factor": "1.5", "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.files.openCostInBytes": "250k", "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        src = Sources(spark, str(tmp_path))
        scoped = PatientScopedSources(src, src.treatment_plans.select("patient_durable_key").distinct())
        scoped.lab_results.write.parquet(f"{tmp_path}/scoped")
        files = spark.read.parquet(f"{tmp_path}/scoped").where("patient_durable_key = 900000000001")
        assert files.selectExpr("_metadata.file_name as f").distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
