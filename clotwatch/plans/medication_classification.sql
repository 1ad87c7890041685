-- Anticoagulant, contraindicated and statin flags of each medication (0/1).
SELECT medication_key,
       CASE WHEN upper(therapeutic_class) = 'ANTICOAGULANTS' AND pharmaceutical_subclass IS NOT NULL
                 AND upper(pharmaceutical_subclass) <> 'ANTICOAGULANTS - CITRATE-BASED' THEN 1 ELSE 0 END AS is_anticoagulant,
       CASE WHEN upper(route) IN ('ORAL', 'INJECTION', 'INTRAVENOUS')
                 AND (contains(upper(generic_name), 'DARALUTEMIDE') OR contains(upper(generic_name), 'REGORAFENIB')
                      OR contains(upper(generic_name), 'CABOZANTINIB') OR contains(upper(generic_name), 'SOFOSBUVIR')
                      OR contains(upper(generic_name), 'VELPATASVIR') OR contains(upper(generic_name), 'VOXILAPREVIR'))
            THEN 1 ELSE 0 END AS is_contraindicated,
       CASE WHEN upper(therapeutic_class) = 'CARDIOVASCULAR' AND contains(upper(simple_generic_name), 'STATIN')
            THEN 1 ELSE 0 END AS is_statin
FROM medications
