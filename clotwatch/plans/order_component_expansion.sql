-- One row per element of a live order's components list that names a medication.
SELECT o.med_order_key, o.patient_durable_key, m.medication_key, m.simple_generic_name, m.therapeutic_class
FROM med_orders o, UNNEST(o.components) AS c(component_key)
JOIN medications m ON m.medication_key = c.component_key
WHERE o.count = 1
