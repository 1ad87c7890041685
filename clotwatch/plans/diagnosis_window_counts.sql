-- Per patient: live diagnosis rows within [I-3m, I+3m], total and by kind, with first and last key.
SELECT patient_durable_key,
       COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN upper(trim(type)) IN ('ENCOUNTER DIAGNOSIS', 'BILLING DIAGNOSIS') THEN 1 ELSE 0 END) AS BIGINT) AS n_encounter,
       CAST(SUM(CASE WHEN upper(trim(type)) IN ('MEDICAL HISTORY', 'PROBLEM LIST', 'HOSPITAL PROBLEM') THEN 1 ELSE 0 END) AS BIGINT) AS n_condition,
       MIN(start_date_key) AS first_date_key, MAX(start_date_key) AS last_date_key
FROM diagnosis_events
WHERE count = 1
  AND start_date_key BETWEEN CAST(strftime(DATE '2026-06-15' - INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
                         AND CAST(strftime(DATE '2026-06-15' + INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
GROUP BY patient_durable_key
