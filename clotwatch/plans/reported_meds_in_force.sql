-- Live reported medications in force on the run date without an order.
SELECT patient_durable_key, medication_key, start_date_key,
       CASE WHEN start_date_key BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(start_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS start_date
FROM med_events
WHERE count = 1
  AND (med_order_key IS NULL OR med_order_key < 0)
  AND start_date_key <= 20260615
  AND (end_date_key IS NULL OR end_date_key < 19000101 OR end_date_key >= 20260615)
