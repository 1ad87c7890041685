-- Past / future flags of each live plan from its start cycle's first-day entries.
WITH days AS (
    SELECT tp.treatment_plan_key, tp.discontinued_date, d.cd AS cd
    FROM treatment_plans tp, UNNEST(tp.cycle_days) AS d(cd)
    WHERE tp.count = 1
      AND d.cd.cycle_number = tp.start_cycle_number
      AND d.cd.day_number = CASE tp.day_numbering_starts_at_zero WHEN 1 THEN 0 WHEN 0 THEN 1 END
)
SELECT treatment_plan_key,
       CAST(MAX(CASE WHEN upper(cd.cycle_status) IN ('STARTED', 'COMPLETED')
                      AND upper(cd.day_status) IN ('STARTED', 'COMPLETED') THEN 1 ELSE 0 END) AS INTEGER) AS is_past,
       CAST(MAX(CASE WHEN (upper(cd.cycle_status) = 'PLANNED' OR upper(cd.day_status) = 'PLANNED')
                      AND (discontinued_date IS NULL OR discontinued_date > DATE '2026-06-15') THEN 1 ELSE 0 END) AS INTEGER) AS is_future
FROM days
GROUP BY treatment_plan_key
