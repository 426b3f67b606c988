WITH latest_admission AS (
    SELECT * FROM mart_admissions
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC) = 1
)
SELECT patient_id,
       coalesce(last_name, '?') || ', ' || coalesce(first_name, '?')
           || ' (Fallnr. ' || coalesce(social_security, '?') || ')' AS patient_label,
       row_number() OVER (ORDER BY last_name NULLS LAST, first_name NULLS LAST, patient_id)
           AS list_rank,
       count(*) OVER () AS n_patients
FROM mart_patients LEFT JOIN latest_admission USING (patient_id)
