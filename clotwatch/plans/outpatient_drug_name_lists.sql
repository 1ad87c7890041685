-- Per patient: sorted distinct simple generic names of live outpatient order components.
WITH n AS (
    SELECT DISTINCT o.patient_durable_key, m.simple_generic_name AS name
    FROM med_orders o, UNNEST(o.components) AS c(component_key)
    JOIN medications m ON m.medication_key = c.component_key
    WHERE o.count = 1 AND upper(trim(o.mode)) = 'OUTPATIENT'
      AND m.simple_generic_name IS NOT NULL AND m.simple_generic_name <> ''
)
SELECT patient_durable_key, string_agg(name, ',' ORDER BY name COLLATE "binary") AS names, CAST(COUNT(*) AS INTEGER) AS n_names
FROM n GROUP BY patient_durable_key
