-- Begun cancer plans with the first acute clot in the six months after their start.
WITH clot AS (
    SELECT DISTINCT patient_durable_key AS patient,
           CAST(try_strptime(CAST(start_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM diagnosis_events
    WHERE count = 1 AND upper(trim(code_set)) = 'ICD-10-CM' AND start_date_key BETWEEN 19000102 AND 99991231
      AND upper(trim(type)) IN ('ENCOUNTER DIAGNOSIS', 'BILLING DIAGNOSIS', 'MEDICAL HISTORY', 'PROBLEM LIST',
                                'HOSPITAL PROBLEM')
      AND regexp_full_match(upper(trim(code)),
          'I26\.(0[29]|9[2349])|I80\.1[0-3]|I82\.2[129]0|(I80\.2[0-59]|I82\.(4[0-69YZ]|6[02]|[ABC]1))[1239]')
),
begun AS (
    SELECT treatment_plan_key, patient_durable_key, treatment_start_date AS d,
           least(DATE '2026-06-15', CAST(treatment_start_date + INTERVAL 6 MONTH AS DATE)) AS e
    FROM treatment_plans
    WHERE count = 1 AND episode_type = 'ONCOLOGY TREATMENT' AND upper(display_name) NOT LIKE '%NON-MALIGNANT%'
      AND treatment_start_date <= DATE '2026-06-15'
      AND len(list_filter(cycle_days, lambda x: x.cycle_number = start_cycle_number
              AND x.day_number = 1 - day_numbering_starts_at_zero
              AND upper(x.cycle_status) IN ('STARTED', 'COMPLETED')
              AND upper(x.day_status) IN ('STARTED', 'COMPLETED'))) > 0
)
SELECT treatment_plan_key, patient_durable_key, d AS treatment_start_date,
       CAST(COALESCE(bool_or(day <= d), false) AS INTEGER) AS earlier_clot,
       min(day) FILTER (day > d AND day <= e) AS vte_date,
       date_diff('day', d, COALESCE(min(day) FILTER (day > d AND day <= e), e)) AS observed_days
FROM begun LEFT JOIN clot ON patient = patient_durable_key
GROUP BY treatment_plan_key, patient_durable_key, d, e
