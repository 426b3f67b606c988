WITH to_patients (child_table, row_id, missing_value) AS (
    SELECT 'admissions', admission_id, patient_id FROM mart_admissions
    UNION ALL SELECT 'gcs_score', score_id, patient_id FROM mart_gcs_score
    UNION ALL SELECT 'register', register_id, patient_id FROM mart_register
    UNION ALL SELECT series_name, consent_id, patient_id FROM mart_consent
),
to_codes (child_table, row_id, column_name, missing_value, list_name) AS (
    SELECT 'admissions', admission_id, 'logical_unit_id', logical_unit_id, 'icu'
    FROM mart_admissions
    UNION ALL
    SELECT 'admissions', admission_id, 'or_status', or_status, 'orstatus' FROM mart_admissions
    UNION ALL
    SELECT series_name, consent_id, 'text_id', text_id, series_name FROM mart_consent
)
SELECT child_table, row_id, 'patient_id' AS column_name, missing_value
FROM to_patients ANTI JOIN mart_patients ON patient_id = missing_value
UNION ALL
SELECT child_table, row_id, column_name, missing_value
FROM to_codes ANTI JOIN mart_lookup ON lookup_name = list_name AND lookup_code = missing_value
WHERE missing_value IS NOT NULL
