-- Latest weight and height per patient in [I-12m, I), metric, with BMI from the unrounded values.
WITH v AS (
    SELECT patient_durable_key, taken_instant, flowsheet_value_key,
           CASE WHEN upper(trim(value_type)) = 'PATIENT WEIGHT' THEN 'weight' ELSE 'height' END AS kind,
           CASE WHEN upper(trim(value_type)) = 'PATIENT WEIGHT'
                THEN CAST(numeric_value AS DECIMAL(38, 20)) * 0.028349523
                ELSE CAST(numeric_value AS DECIMAL(38, 20)) * 2.54 END AS metric
    FROM vitals
    WHERE count = 1 AND upper(trim(value_type)) IN ('PATIENT WEIGHT', 'PATIENT HEIGHT')
      AND date_key >= CAST(strftime(DATE '2026-06-15' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
      AND date_key < 20260615
),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_durable_key, kind
                                 ORDER BY taken_instant DESC, flowsheet_value_key DESC) AS rn
    FROM v
),
w AS (
    SELECT patient_durable_key,
           MAX(CASE WHEN kind = 'weight' THEN metric END) AS kg,
           MAX(CASE WHEN kind = 'weight' THEN taken_instant END) AS weight_instant,
           MAX(CASE WHEN kind = 'height' THEN metric END) AS cm,
           MAX(CASE WHEN kind = 'height' THEN taken_instant END) AS height_instant
    FROM r WHERE rn = 1 GROUP BY patient_durable_key
)
SELECT patient_durable_key,
       CAST(round(kg, 2) AS DECIMAL(18, 2)) AS weight_kg, weight_instant,
       CAST(round(cm, 2) AS DECIMAL(18, 2)) AS height_cm, height_instant,
       CAST(round(CASE WHEN cm <> 0 THEN CAST(kg AS DOUBLE) / ((CAST(cm AS DOUBLE) / 100) * (CAST(cm AS DOUBLE) / 100)) END, 2)
            AS DECIMAL(18, 2)) AS bmi
FROM w
