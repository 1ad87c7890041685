-- Weight and height readings of [I-12m, I) in kg and cm, ranked newest first per patient and kind.
WITH v AS (
    SELECT flowsheet_value_key, patient_durable_key, taken_instant, numeric_value,
           CASE WHEN upper(trim(value_type)) = 'PATIENT WEIGHT' THEN 'weight' ELSE 'height' END AS kind
    FROM vitals
    WHERE count = 1 AND upper(trim(value_type)) IN ('PATIENT WEIGHT', 'PATIENT HEIGHT')
      AND date_key >= CAST(strftime(DATE '2026-06-15' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
      AND date_key < 20260615
)
SELECT flowsheet_value_key, patient_durable_key, kind,
       CAST(numeric_value * CASE kind WHEN 'weight' THEN 0.028349523 ELSE 2.54 END AS DECIMAL(28, 10)) AS value_metric,
       taken_instant,
       CAST(ROW_NUMBER() OVER (PARTITION BY patient_durable_key, kind
                               ORDER BY taken_instant DESC, flowsheet_value_key DESC) AS INTEGER) AS rank
FROM v
