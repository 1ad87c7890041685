-- Unbroken anticoagulant periods, found day by day: every covered day is listed, and adjoining days form a period.
WITH drug AS (
    SELECT medication_key, simple_generic_name AS name FROM medications
    WHERE upper(therapeutic_class) = 'ANTICOAGULANTS'
      AND upper(pharmaceutical_subclass) NOT IN ('ANTICOAGULANTS - CITRATE-BASED')
      AND upper(trim(pharmaceutical_subclass)) <> 'HEPARINS'
),
raw AS (
    SELECT patient_durable_key AS patient, start_date_key AS s, ordered_date_key AS o, end_date_key AS e,
           discontinued_date_key AS x, unnest(components) AS medication_key
    FROM med_orders
    WHERE count = 1 AND upper(trim(mode)) = 'OUTPATIENT' AND coalesce(is_pending, 0) <> 1
    UNION ALL
    SELECT patient_durable_key, start_date_key, NULL, end_date_key, NULL, medication_key
    FROM med_events WHERE count = 1 AND (med_order_key IS NULL OR med_order_key < 0)
),
dated AS (
    SELECT patient, name, coalesce(
               CASE WHEN s > 19000101 AND s < 99990101 THEN CAST(try_strptime(CAST(s AS VARCHAR), '%Y%m%d') AS DATE) END,
               CASE WHEN o > 19000101 AND o < 99990101 THEN CAST(try_strptime(CAST(o AS VARCHAR), '%Y%m%d') AS DATE) END
           ) AS first_day, least(
               CASE WHEN e > 19000101 AND e < 99990101 THEN CAST(try_strptime(CAST(e AS VARCHAR), '%Y%m%d') AS DATE) END,
               CASE WHEN x > 19000101 AND x < 99990101 THEN CAST(try_strptime(CAST(x AS VARCHAR), '%Y%m%d') AS DATE) END
           ) AS last_day
    FROM raw JOIN drug USING (medication_key)
),
record AS (
    SELECT DISTINCT patient, name, first_day, coalesce(last_day, (SELECT max(greatest(first_day, last_day)) + 2 FROM dated)) AS last_day
    FROM dated WHERE first_day IS NOT NULL AND coalesce(last_day >= first_day, true)
),
covered AS (
    SELECT DISTINCT patient, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d FROM record
),
island AS (
    SELECT patient, min(d) AS first_day, max(d) AS last_day
    FROM (SELECT patient, d, d - CAST(row_number() OVER (PARTITION BY patient ORDER BY d) AS INTEGER) AS run FROM covered)
    GROUP BY patient, run
)
SELECT i.patient AS patient_durable_key, i.first_day,
       CASE WHEN i.last_day < (SELECT max(greatest(first_day, last_day)) + 2 FROM dated) THEN i.last_day END AS last_day,
       string_agg(DISTINCT nullif(name, ''), ',' ORDER BY nullif(name, '')) AS drugs
FROM island i JOIN record r ON r.patient = i.patient AND r.first_day BETWEEN i.first_day AND i.last_day
GROUP BY i.patient, i.first_day, i.last_day
