-- Each live plan's current provider (greatest key among current rows); site group 'other' with an empty lookup.
WITH cur AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY provider_durable_key ORDER BY provider_key DESC) AS rn
        FROM providers WHERE is_current = 1
    ) WHERE rn = 1
)
SELECT tp.treatment_plan_key, c.name AS provider_name, c.email AS provider_email,
       CASE WHEN c.provider_durable_key IS NOT NULL THEN 'other' END AS provider_location
FROM treatment_plans tp
LEFT JOIN cur c ON c.provider_durable_key = tp.plan_provider_durable_key
WHERE tp.count = 1
