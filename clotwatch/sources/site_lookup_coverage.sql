-- Values in use or listed in a site lookup, with what they are mapped to and how many people have them.
WITH used AS (
    SELECT 'country' AS field, upper(trim(COALESCE(country_of_origin, ''))) AS value, patient_durable_key AS person
    FROM patients WHERE is_current = 1
    UNION ALL
    SELECT 'language', upper(trim(COALESCE(preferred_language, ''))), patient_durable_key
    FROM patients WHERE is_current = 1
    UNION ALL
    SELECT 'location', upper(trim(COALESCE(primary_location, ''))), provider_durable_key
    FROM providers WHERE is_current = 1
),
listed AS (
    SELECT 'country' AS field, country AS value, race AS mapped_to, NULL::BIGINT AS person FROM country_races
    UNION ALL SELECT 'language', language, race, NULL FROM language_races
    UNION ALL SELECT 'location', location, site_group, NULL FROM location_groups
)
SELECT field, value, max(mapped_to) AS mapped_to, count(DISTINCT person) AS people
FROM (SELECT field, value, NULL AS mapped_to, person FROM used UNION ALL SELECT * FROM listed)
WHERE value IS NOT NULL
GROUP BY field, value
