-- Per patient: earliest stage 4 at any time, else the highest stage in [I-6m, I+6m], earliest first.
WITH ev AS (
    SELECT patient_durable_key, stage_group,
           CASE upper(trim(stage_group_general)) WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4 END AS stage,
           COALESCE(stage_edit_instant,
                    CAST(CASE WHEN stage_date_key BETWEEN 10000101 AND 99991231
                              THEN CAST(try_strptime(CAST(stage_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS TIMESTAMP)) AS stage_time
    FROM staging
    WHERE count = 1 AND stage_group IS NOT NULL
      AND upper(trim(stage_group)) NOT IN ('STAGE UNKNOWN', 'NO STAGE RECOMMENDED')
      AND NOT upper(trim(stage_group)) LIKE '%UNSPECIFIED'
),
s4 AS (
    SELECT patient_durable_key, 4 AS recorded_stage, MIN(stage_time) AS t FROM ev WHERE stage = 4 GROUP BY 1
),
win AS (
    SELECT patient_durable_key, stage AS recorded_stage, stage_time AS t FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_durable_key ORDER BY stage DESC NULLS LAST, stage_time) AS rn
        FROM ev
        WHERE stage_time BETWEEN TIMESTAMP '2025-12-15 00:00:00' AND TIMESTAMP '2026-12-15 00:00:00'
    ) WHERE rn = 1
)
SELECT patient_durable_key, CAST(recorded_stage AS INTEGER) AS recorded_stage, CAST(t AS DATE) AS recorded_stage_date FROM s4
UNION ALL
SELECT patient_durable_key, CAST(recorded_stage AS INTEGER), CAST(t AS DATE) FROM win
WHERE patient_durable_key NOT IN (SELECT patient_durable_key FROM s4)
