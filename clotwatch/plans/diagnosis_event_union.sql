-- Qualifying diagnosis rows tagged EVENT (encounter, billing) or COND (history, problem list, hospital problem).
SELECT patient_durable_key, diagnosis_key, upper(trim(code)) AS code,
       CASE WHEN upper(trim(type)) IN ('ENCOUNTER DIAGNOSIS', 'BILLING DIAGNOSIS') THEN 'EVENT' ELSE 'COND' END AS kind,
       start_date_key,
       CASE WHEN start_date_key BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(start_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS start_date
FROM diagnosis_events
WHERE count = 1
  AND upper(trim(code_set)) = 'ICD-10-CM'
  AND start_date_key > 19000101
  AND start_date_key <= CAST(strftime(DATE '2026-06-15' + INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
  AND (upper(trim(type)) IN ('ENCOUNTER DIAGNOSIS', 'BILLING DIAGNOSIS')
       OR (upper(trim(type)) IN ('MEDICAL HISTORY', 'PROBLEM LIST', 'HOSPITAL PROBLEM')
           AND (end_date_key IS NULL OR end_date_key < 19000101 OR end_date_key >= 20260615)))
