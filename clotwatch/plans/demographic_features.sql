-- Age, sex, cleaned race and ethnicity at the run date (country and language lookups empty).
WITH race_label(pattern, label) AS (
    VALUES ('BLACK OR AFRICAN AMERICAN', 'Black or African American'),
           ('WHITE OR CAUCASIAN', 'White'),
           ('ASIAN', 'Asian'),
           ('AMERICAN INDIAN OR ALASKA NATIVE', 'American Indian or Alaska Native'),
           ('%PACIFIC ISLANDER%', 'Native Hawaiian or Other Pacific Islander')
),
ethnicity_label(value, label) AS (
    VALUES ('CUBAN', 'hispanic'), ('HISPANIC/LATINO- ALL OTHER', 'hispanic'), ('MEXICAN OR CHICANO', 'hispanic'),
           ('OTHER HISPANIC, LATINO OR SPANISH ORIGIN', 'hispanic'), ('PUERTO RICAN', 'hispanic'),
           ('BLACK/AFRICAN AMERICAN', 'non-hispanic'), ('NOT HISPANIC/LATINO', 'non-hispanic')
),
person AS (
    SELECT * FROM patients
    WHERE is_current = 1 AND start_date <= DATE '2026-06-15' AND COALESCE(end_date, DATE '9999-12-31') >= DATE '2026-06-15'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY patient_durable_key
                               ORDER BY start_date DESC, end_date DESC NULLS LAST, patient_key DESC) = 1
),
-- Both race columns as rows, the first column ahead.
race AS (
    SELECT patient_durable_key, arg_min(label, place) AS label
    FROM (SELECT patient_durable_key, 1 AS place, first_race AS value FROM person
          UNION ALL SELECT patient_durable_key, 2, second_race FROM person) r
    JOIN race_label ON upper(trim(value)) LIKE pattern
    GROUP BY patient_durable_key
)
SELECT p.patient_durable_key,
       CAST(2026 - year(birth_date) AS INTEGER) AS age,
       sex,
       COALESCE(race.label, 'Other') AS clean_race,
       COALESCE(e.label, IF(upper(trim(preferred_language)) = 'SPANISH', 'hispanic', 'Unknown')) AS clean_ethnicity
FROM person p
LEFT JOIN race ON race.patient_durable_key IS NOT DISTINCT FROM p.patient_durable_key
LEFT JOIN ethnicity_label e ON e.value = upper(trim(p.ethnicity))
