-- Pairs of versions of one patient whose [start, end] intervals (NULL end = open) share a day.
SELECT a.patient_durable_key, a.patient_key AS patient_key_a, b.patient_key AS patient_key_b,
       greatest(a.start_date, b.start_date) AS overlap_start,
       CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date
            ELSE least(a.end_date, b.end_date) END AS overlap_end
FROM patients a JOIN patients b
  ON a.patient_durable_key = b.patient_durable_key AND a.patient_key < b.patient_key
WHERE a.start_date IS NOT NULL AND b.start_date IS NOT NULL
  AND (a.end_date IS NULL OR b.start_date <= a.end_date)
  AND (b.end_date IS NULL OR a.start_date <= b.end_date)
