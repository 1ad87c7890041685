-- Latest live lab result per (patient, component): greatest collection time (NULL lowest), then result key.
SELECT patient_durable_key, lab_component_key, lab_result_key, collection_instant,
       CASE WHEN prioritized_date_key BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(prioritized_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS collection_date,
       numeric_value
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_durable_key, lab_component_key
                                 ORDER BY collection_instant DESC NULLS LAST, lab_result_key DESC) AS rn
    FROM lab_results WHERE count = 1
) WHERE rn = 1
