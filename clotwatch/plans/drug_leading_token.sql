-- Each medication's agent: a fixed override, else the upper-cased text before the first separator.
SELECT medication_key,
       CASE WHEN upper(name) LIKE 'ADO-TRASTUZUMAB%' OR upper(name) LIKE 'FAM-TRASTUZUMAB%' THEN 'TRASTUZUMAB'
            WHEN contains(upper(name), 'IBRITUMOMAB') THEN 'IBRITUMOMAB'
            WHEN upper(name) LIKE 'TOSITUMOMAB%' THEN 'TOSITUMOMAB'
            WHEN upper(name) LIKE 'ZIV-AFLIBERCEPT%' THEN 'AFLIBERCEPT'
            ELSE nullif(regexp_extract(upper(name), '^[^ /,-]*', 0), '') END AS agent
FROM medications
