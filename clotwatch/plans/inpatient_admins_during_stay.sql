-- Live doses inside a live stay that covers the run date, or given on it; one row per (stay, dose row).
SELECT e.patient_durable_key, e.encounter_key, a.med_order_key, a.administration_date_key,
       a.administration_action, a.dose_unit
FROM encounters e
JOIN med_admins a ON a.patient_durable_key = e.patient_durable_key
WHERE e.count = 1 AND a.count = 1
  AND e.admission_date_key > 19000101 AND e.admission_date_key <= 20260615
  AND (e.discharge_date_key IS NULL OR e.discharge_date_key >= 20260615)
  AND ((a.administration_date_key >= e.admission_date_key
        AND a.administration_date_key <= COALESCE(e.discharge_date_key, 20260615))
       OR a.administration_date_key = 20260615)
