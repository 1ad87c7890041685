-- Per patient: latest live admission within [I-3m, I] with unknown length or at least 3 whole days.
SELECT patient_durable_key,
       CASE WHEN MAX(admission_date_key) BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(MAX(admission_date_key) AS VARCHAR), '%Y%m%d') AS DATE) END AS hosp_hx_date
FROM encounters
WHERE count = 1 AND admission_date_key IS NOT NULL
  AND admission_date_key BETWEEN CAST(strftime(DATE '2026-06-15' - INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER) AND 20260615
  AND (length_of_stay_days IS NULL OR trunc(length_of_stay_days) >= 3)
GROUP BY patient_durable_key
