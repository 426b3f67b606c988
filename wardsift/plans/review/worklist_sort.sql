WITH latest_admission AS (
    SELECT * FROM mart_admissions
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC) = 1
),
latest_score AS (
    SELECT patient_id, max(time_stamp) AS gcs_latest_date,
           arg_max(gcs_value, time_stamp) FILTER (gcs_value IS NOT NULL) AS gcs_latest
    FROM mart_gcs_score GROUP BY patient_id
),
decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
)
SELECT patient_id,
       row_number() OVER (ORDER BY code_text NULLS FIRST, admission_date::DATE DESC NULLS LAST,
                                   gcs_latest NULLS LAST, patient_id) AS list_rank,
       code_text AS icu, strftime(admission_date, '%Y-%m-%d') AS admission_day, gcs_latest
FROM decided LEFT JOIN latest_admission USING (patient_id) LEFT JOIN latest_score USING (patient_id)
LEFT JOIN mart_lookup ON lookup_name = 'icu' AND lookup_code = logical_unit_id
WHERE registered = ''
