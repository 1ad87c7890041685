-- Per patient: last (on or before I) and planned (after I) infusion and heme-onc visit dates.
WITH v AS (
    SELECT patient_durable_key,
           CASE WHEN date_key BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS d,
           CASE WHEN contains(upper(trim(department_name)), 'INFUSION') THEN 'infusion'
                WHEN contains(upper(trim(department_name)), 'ONC') OR contains(upper(trim(department_name)), 'HEM') THEN 'hemeonc'
           END AS dept
    FROM encounters
    WHERE count = 1
      AND upper(trim(type)) IN ('APPOINTMENT', 'INFUSION', 'OFFICE VISIT')
      AND upper(trim(derived_status)) IN ('COMPLETE', 'POSSIBLE')
      AND upper(trim(service_area_id)) = '10'
      AND date_key BETWEEN CAST(strftime(DATE '2026-06-15' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
                       AND CAST(strftime(DATE '2026-06-15' + INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
      AND NOT contains(upper(trim(department_name)), 'CONCIERGE')
)
SELECT patient_durable_key,
       MAX(CASE WHEN dept = 'infusion' AND d <= DATE '2026-06-15' THEN d END) AS last_infusion_date,
       MIN(CASE WHEN dept = 'infusion' AND d > DATE '2026-06-15' THEN d END) AS planned_infusion_date,
       MAX(CASE WHEN dept = 'hemeonc' AND d <= DATE '2026-06-15' THEN d END) AS last_onc_date,
       MIN(CASE WHEN dept = 'hemeonc' AND d > DATE '2026-06-15' THEN d END) AS planned_onc_date
FROM v WHERE dept IS NOT NULL
GROUP BY patient_durable_key
