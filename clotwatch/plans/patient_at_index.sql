-- The current patient version valid on the run date, latest start, then latest end (NULL lowest), then key.
SELECT patient_durable_key, patient_key, name, primary_mrn, birth_date, sex
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_durable_key
                                 ORDER BY start_date DESC, end_date DESC NULLS LAST, patient_key DESC) AS rn
    FROM patients
    WHERE is_current = 1 AND start_date <= DATE '2026-06-15' AND (end_date IS NULL OR end_date >= DATE '2026-06-15')
)
WHERE rn = 1
