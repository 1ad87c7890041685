-- Distinct diagnosis rows over all eight columns, with how many input rows each stands for.
SELECT patient_durable_key, diagnosis_key, code_set, code, type, start_date_key, end_date_key, count,
       COUNT(*) AS n_copies
FROM diagnosis_events
GROUP BY ALL
