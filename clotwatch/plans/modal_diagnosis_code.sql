-- Per patient: the most frequent code within [I-3m, I+3m]; ties to the earliest key, then the code.
WITH c AS (
    SELECT patient_durable_key, upper(trim(code)) AS code, COUNT(*) AS n_rows, MIN(start_date_key) AS first_date_key
    FROM diagnosis_events
    WHERE count = 1 AND code_set = 'ICD-10-CM'
      AND start_date_key BETWEEN CAST(strftime(DATE '2026-06-15' - INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
                             AND CAST(strftime(DATE '2026-06-15' + INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
    GROUP BY 1, 2
)
SELECT patient_durable_key, code, n_rows, first_date_key FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_durable_key ORDER BY n_rows DESC, first_date_key, code) AS rn FROM c
) WHERE rn = 1
