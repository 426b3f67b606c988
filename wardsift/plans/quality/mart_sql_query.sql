SELECT patient_id,
       (SELECT count(*) FROM mart_admissions a WHERE a.patient_id = p.patient_id) AS admissions,
       (SELECT count(*) FROM mart_gcs_score s WHERE s.patient_id = p.patient_id) AS scores,
       (SELECT count(*) FROM mart_consent c
        WHERE c.patient_id = p.patient_id AND series_name = 'general_consent') AS general_consents,
       (SELECT count(*) FROM mart_consent c
        WHERE c.patient_id = p.patient_id AND series_name = 'unit_consent') AS unit_consents
FROM mart_patients p
