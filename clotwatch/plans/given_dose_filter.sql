-- Live administration rows that record a dose given.
SELECT patient_durable_key, med_order_key, administration_date_key, administration_action, dose_unit
FROM med_admins
WHERE count = 1
  AND (upper(administration_action) LIKE 'GIVEN%' OR upper(administration_action) LIKE 'NEW%'
       OR upper(administration_action) IN ('BOLUS', 'PUSH', 'RESTARTED', 'IV RESUME', 'PATCH APPLIED', 'PATIENT/FAMILY ADMIN'))
