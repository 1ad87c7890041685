"""Declared schemas of the twelve health-record sources (Spark DDL).

Reading a source through its declared schema makes a file whose columns
cannot be read as these types fail the job instead of yielding rows.
"""

from __future__ import annotations

_CYCLE_DAY = (
    "struct<cycle_day_key: bigint, cycle_number: int, day_number: int, "
    "cycle_status: string, day_status: string>"
)

DDL = {
    "providers": (
        "provider_key bigint, provider_durable_key bigint, is_current int, name string, "
        "email string, primary_location string"
    ),
    "medications": (
        "medication_key bigint, name string, simple_generic_name string, generic_name string, "
        "therapeutic_class string, pharmaceutical_subclass string, route string, strength string"
    ),
    "patients": (
        "patient_key bigint, patient_durable_key bigint, patient_external_id string, "
        "is_current int, start_date date, end_date date, name string, primary_mrn string, "
        "birth_date date, sex string, first_race string, second_race string, ethnicity string, "
        "country_of_origin string, preferred_language string"
    ),
    "treatment_plans": (
        "treatment_plan_key bigint, plan_external_id string, patient_durable_key bigint, "
        "plan_provider_durable_key bigint, episode_type string, display_name string, "
        "status string, plan_start_date date, treatment_start_date date, created_on_date date, "
        "discontinued_date date, discontinue_reason string, start_cycle_number int, "
        "day_numbering_starts_at_zero int, creation_instant timestamp_ntz, "
        f"last_updated_instant timestamp_ntz, count int, cycle_days array<{_CYCLE_DAY}>"
    ),
    "med_orders": (
        "med_order_key bigint, patient_durable_key bigint, medication_key bigint, "
        "components array<bigint>, treatment_plan_key bigint, cycle_day_key bigint, "
        "order_type string, order_category string, mode string, is_pending int, "
        "ordered_date_key int, start_date_key int, end_date_key int, "
        "discontinued_date_key int, count int"
    ),
    "med_admins": (
        "patient_durable_key bigint, med_order_key bigint, administration_date_key int, "
        "administration_instant timestamp_ntz, administration_action string, "
        "dose_unit string, count int"
    ),
    "med_events": (
        "patient_durable_key bigint, medication_key bigint, med_order_key bigint, "
        "start_date_key int, end_date_key int, count int"
    ),
    "diagnosis_events": (
        "patient_durable_key bigint, diagnosis_key bigint, code_set string, code string, "
        "type string, start_date_key int, end_date_key int, count int"
    ),
    "lab_results": (
        "lab_result_key bigint, patient_durable_key bigint, lab_component_key bigint, "
        "loinc_code string, component_name string, procedure_key bigint, "
        "procedure_name string, prioritized_date_key int, collection_instant timestamp_ntz, "
        "numeric_value decimal(18,4), unit string, count int"
    ),
    "vitals": (
        "flowsheet_value_key bigint, patient_durable_key bigint, flowsheet_row_key bigint, "
        "value_type string, date_key int, taken_instant timestamp_ntz, "
        "numeric_value decimal(18,4), count int"
    ),
    "encounters": (
        "encounter_key bigint, patient_durable_key bigint, department_key bigint, "
        "department_name string, service_area_id string, date_key int, type string, "
        "derived_status string, admission_date_key int, discharge_date_key int, "
        "length_of_stay_days decimal(9,2), count int"
    ),
    "staging": (
        "patient_durable_key bigint, stage_group string, stage_group_general string, "
        "stage_edit_instant timestamp_ntz, stage_date_key int, count int"
    ),
}

TABLES = tuple(DDL)

# Readers accept the DDL text directly, so no session is needed to build them.
SCHEMAS: dict[str, str] = dict(DDL)


def _columns(ddl: str) -> list[tuple[str, str]]:
    """Top-level (name, type) pairs of a DDL string (nested types kept whole)."""
    cols, depth, cur = [], 0, ""
    for ch in ddl + ",":
        if ch == "," and depth == 0:
            name, _, typ = cur.strip().partition(" ")
            cols.append((name, typ.strip()))
            cur = ""
            continue
        depth += ch in "<("
        depth -= ch in ">)"
        cur += ch
    return cols


COLUMNS = {name: _columns(ddl) for name, ddl in DDL.items()}

# Tables without a live-row marker: dimensions count every row.
DIMENSIONS = ("providers", "medications", "patients")

# Each table's identifying key: its first column.
FIRST_COLUMN = {name: COLUMNS[name][0][0] for name in TABLES}

# Columns holding yyyyMMdd int keys, per table.
DATE_KEY_COLUMNS = {
    name: [c for c, t in COLUMNS[name] if t == "int" and (c.endswith("_date_key") or c == "date_key")]
    for name in TABLES
}
