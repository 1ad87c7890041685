-- Per (table, reference column): non-null references and those with no matching row.
WITH refs AS (
    SELECT 'treatment_plans' AS table_name, 'patient_durable_key' AS column_name, patient_durable_key AS v FROM treatment_plans
    UNION ALL SELECT 'med_orders', 'patient_durable_key', patient_durable_key FROM med_orders
    UNION ALL SELECT 'med_admins', 'patient_durable_key', patient_durable_key FROM med_admins
    UNION ALL SELECT 'med_events', 'patient_durable_key', patient_durable_key FROM med_events
    UNION ALL SELECT 'diagnosis_events', 'patient_durable_key', patient_durable_key FROM diagnosis_events
    UNION ALL SELECT 'lab_results', 'patient_durable_key', patient_durable_key FROM lab_results
    UNION ALL SELECT 'vitals', 'patient_durable_key', patient_durable_key FROM vitals
    UNION ALL SELECT 'encounters', 'patient_durable_key', patient_durable_key FROM encounters
    UNION ALL SELECT 'staging', 'patient_durable_key', patient_durable_key FROM staging
    UNION ALL SELECT 'med_orders', 'medication_key', medication_key FROM med_orders
    UNION ALL SELECT 'med_events', 'medication_key', medication_key FROM med_events
    UNION ALL SELECT 'med_admins', 'med_order_key', med_order_key FROM med_admins
    UNION ALL SELECT 'med_events', 'med_order_key', med_order_key FROM med_events
),
known AS (
    SELECT 'patient_durable_key' AS column_name, patient_durable_key AS v FROM patients
    UNION SELECT 'medication_key', medication_key FROM medications
    UNION SELECT 'med_order_key', med_order_key FROM med_orders WHERE med_order_key >= 0
)
SELECT r.table_name, r.column_name, COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = r.column_name AND k.v = r.v)
                     THEN 1 ELSE 0 END) AS BIGINT) AS n_orphan
FROM refs r
WHERE r.v IS NOT NULL
GROUP BY r.table_name, r.column_name
