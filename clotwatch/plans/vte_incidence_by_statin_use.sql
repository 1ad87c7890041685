-- Kaplan-Meier incidence of a first acute clot after treatment start, with and without a statin on that day.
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
    SELECT patient_durable_key AS patient, treatment_start_date AS d,
           least(DATE '2026-06-15', CAST(treatment_start_date + INTERVAL 6 MONTH AS DATE)) AS e
    FROM treatment_plans
    WHERE count = 1 AND episode_type = 'ONCOLOGY TREATMENT' AND upper(display_name) NOT LIKE '%NON-MALIGNANT%'
      AND treatment_start_date <= DATE '2026-06-15'
      AND len(list_filter(cycle_days, lambda x: x.cycle_number = start_cycle_number
              AND x.day_number = 1 - day_numbering_starts_at_zero
              AND upper(x.cycle_status) IN ('STARTED', 'COMPLETED')
              AND upper(x.day_status) IN ('STARTED', 'COMPLETED'))) > 0
    QUALIFY row_number() OVER (PARTITION BY patient_durable_key ORDER BY treatment_start_date, treatment_plan_key) = 1
),
statin AS (
    SELECT medication_key FROM medications
    WHERE upper(therapeutic_class) = 'CARDIOVASCULAR' AND upper(simple_generic_name) LIKE '%STATIN%'
),
taken AS (
    SELECT patient_durable_key AS patient, start_date_key AS s, ordered_date_key AS o, end_date_key AS x,
           discontinued_date_key AS y, unnest(components) AS medication_key
    FROM med_orders
    WHERE count = 1 AND upper(trim(mode)) = 'OUTPATIENT' AND coalesce(is_pending, 0) <> 1
    UNION ALL
    SELECT patient_durable_key, start_date_key, NULL, end_date_key, NULL, medication_key
    FROM med_events WHERE count = 1 AND (med_order_key IS NULL OR med_order_key < 0)
),
person AS (
    SELECT b.patient, d, e, min(day) FILTER (day > d AND day <= e) AS clot_day,
           EXISTS (SELECT 1 FROM taken t JOIN statin USING (medication_key)
                   WHERE t.patient = b.patient AND least(s, o) <= CAST(strftime(d, '%Y%m%d') AS INTEGER)
                     AND (x IS NULL OR x < 19000101 OR x >= CAST(strftime(d, '%Y%m%d') AS INTEGER))
                     AND (y IS NULL OR y < 19000101 OR y >= CAST(strftime(d, '%Y%m%d') AS INTEGER))) AS treated
    FROM begun b LEFT JOIN clot c ON c.patient = b.patient
    GROUP BY b.patient, d, e
    HAVING NOT coalesce(bool_or(day <= d), false)
),
seen AS (
    SELECT CAST(treated AS INTEGER) AS on_statin, date_diff('day', d, coalesce(clot_day, e)) AS days, clot_day IS NOT NULL AS clot
    FROM person
),
point AS (
    SELECT DISTINCT on_statin, 0 AS day FROM seen UNION SELECT on_statin, days FROM seen WHERE clot
),
counted AS (
    SELECT p.on_statin, p.day, count(*) FILTER (s.days >= p.day) AS at_risk,
           count(*) FILTER (s.clot AND s.days = p.day) AS clots
    FROM point p JOIN seen s USING (on_statin) GROUP BY p.on_statin, p.day
)
SELECT on_statin, day, at_risk, clots,
       1 - product(1 - clots / at_risk) OVER (PARTITION BY on_statin ORDER BY day) AS incidence
FROM counted
