-- Latest live result per (patient, lab component) with prioritized key in [I-3m, I).
SELECT patient_durable_key, lab_component_key, lab_result_key, numeric_value, collection_instant FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_durable_key, lab_component_key
                                 ORDER BY collection_instant DESC NULLS LAST, lab_result_key DESC) AS rn
    FROM lab_results
    WHERE count = 1
      AND prioritized_date_key >= CAST(strftime(DATE '2026-06-15' - INTERVAL 3 MONTH, '%Y%m%d') AS INTEGER)
      AND prioritized_date_key < 20260615
) WHERE rn = 1
