-- The clean lab table: one row per lab result key (copies of a key are identical).
SELECT DISTINCT lab_result_key, patient_durable_key, lab_component_key, loinc_code, component_name, procedure_key,
       procedure_name, prioritized_date_key, collection_instant, numeric_value, unit, count
FROM lab_results
