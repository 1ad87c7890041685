-- Identifying-key values held by several rows (or NULL), with the number of distinct full rows among them.
WITH k AS (
    SELECT 'patients' AS table_name, patient_key AS key_value, md5(CAST(t AS VARCHAR)) AS row_hash FROM patients t
    UNION ALL SELECT 'providers', provider_key, md5(CAST(t AS VARCHAR)) FROM providers t
    UNION ALL SELECT 'medications', medication_key, md5(CAST(t AS VARCHAR)) FROM medications t
    UNION ALL SELECT 'treatment_plans', treatment_plan_key, md5(CAST(t AS VARCHAR)) FROM treatment_plans t
    UNION ALL SELECT 'med_orders', med_order_key, md5(CAST(t AS VARCHAR)) FROM med_orders t
    UNION ALL SELECT 'lab_results', lab_result_key, md5(CAST(t AS VARCHAR)) FROM lab_results t
    UNION ALL SELECT 'vitals', flowsheet_value_key, md5(CAST(t AS VARCHAR)) FROM vitals t
    UNION ALL SELECT 'encounters', encounter_key, md5(CAST(t AS VARCHAR)) FROM encounters t
)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, COUNT(*) AS n_rows, COUNT(DISTINCT row_hash) AS n_distinct_rows
FROM k
GROUP BY table_name, key_value
HAVING COUNT(*) > 1 OR key_value IS NULL
