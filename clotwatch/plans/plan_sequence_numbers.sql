-- Live plans numbered per patient by plan date (NULL first) then key, with the previous plan's date.
SELECT patient_durable_key, treatment_plan_key,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS plan_num,
       LAG(plan_start_date) OVER w AS prev_plan_date
FROM treatment_plans
WHERE count = 1
WINDOW w AS (PARTITION BY patient_durable_key ORDER BY plan_start_date ASC NULLS FIRST, treatment_plan_key)
