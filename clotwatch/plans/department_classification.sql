-- Each distinct department: infusion or hemeonc by the first matching name rule, else NULL.
SELECT department_key, department_name,
       CASE WHEN contains(upper(department_name), 'CONCIERGE') THEN NULL
            WHEN contains(upper(department_name), 'INFUSION') THEN 'infusion'
            WHEN contains(upper(department_name), 'ONC') OR contains(upper(department_name), 'HEM') THEN 'hemeonc'
       END AS department_class
FROM (SELECT DISTINCT department_key, department_name FROM encounters)
