-- Every distinct non-null date key of the diagnosis events, decoded, with its integer realness.
SELECT date_key,
       CASE WHEN date_key BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS decoded,
       CASE WHEN date_key > 19000101 THEN 1 ELSE 0 END AS is_real
FROM (SELECT start_date_key AS date_key FROM diagnosis_events
      UNION SELECT end_date_key FROM diagnosis_events)
WHERE date_key IS NOT NULL
