WITH latest_admission AS (
    SELECT * FROM mart_admissions
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC) = 1
),
decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
),
usable AS (
    SELECT * FROM mart_gcs_score WHERE time_stamp IS NOT NULL AND gcs_value BETWEEN 3 AND 15
)
SELECT patient_id, birth_date, social_security, admission_date, logical_unit_id,
       count(score_id) AS scores, arg_min(gcs_value, time_stamp) AS gcs_first,
       min(gcs_value) AS gcs_lowest, arg_max(gcs_value, time_stamp) AS gcs_last
FROM decided LEFT JOIN latest_admission USING (patient_id) LEFT JOIN usable USING (patient_id)
WHERE registered = 'Ja'
GROUP BY ALL
