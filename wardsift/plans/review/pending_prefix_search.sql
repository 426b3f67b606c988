WITH latest_admission AS (
    SELECT * FROM mart_admissions
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC) = 1
),
decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
),
searched AS (
    SELECT patient_id, last_name, first_name, code_text AS icu, unnest([
        CASE WHEN lower(last_name) LIKE 'br%' THEN 'last_name' END,
        CASE WHEN lower(first_name) LIKE 'd%' THEN 'first_name' END,
        CASE WHEN patient_id::VARCHAR LIKE '1%' THEN 'patient_id' END,
        CASE WHEN lower(icu) LIKE 'intensiv sü%' THEN 'icu' END,
        CASE WHEN lower(last_name) LIKE 'b%' AND lower(icu) LIKE 'intensiv%' THEN 'combined' END
    ]) AS search_name
    FROM decided LEFT JOIN latest_admission USING (patient_id)
    LEFT JOIN mart_lookup ON lookup_name = 'icu' AND lookup_code = logical_unit_id
    WHERE registered = ''
)
SELECT search_name, patient_id, last_name, first_name, icu
FROM searched WHERE search_name IS NOT NULL
