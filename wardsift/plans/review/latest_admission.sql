WITH latest_admission AS (
    SELECT * FROM mart_admissions
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC) = 1
)
SELECT patient_id, admission_id, admission_date, social_security, bed_id,
       units.code_text AS icu, statuses.code_text AS status
FROM mart_patients LEFT JOIN latest_admission USING (patient_id)
LEFT JOIN mart_lookup units ON units.lookup_name = 'icu' AND units.lookup_code = logical_unit_id
LEFT JOIN mart_lookup statuses
    ON statuses.lookup_name = 'orstatus' AND statuses.lookup_code = or_status
