-- Patients whose number of current versions is not exactly one.
SELECT patient_durable_key,
       CAST(SUM(CASE WHEN is_current = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_current,
       COUNT(*) AS n_versions
FROM patients
GROUP BY patient_durable_key
HAVING SUM(CASE WHEN is_current = 1 THEN 1 ELSE 0 END) <> 1
