-- Patient-version counts per normalized country of origin and preferred language.
SELECT field, value, COUNT(*) AS n_rows FROM (
    SELECT 'country' AS field, upper(trim(COALESCE(country_of_origin, ''))) AS value FROM patients
    UNION ALL
    SELECT 'language', upper(trim(COALESCE(preferred_language, ''))) FROM patients
) GROUP BY field, value
