WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
)
SELECT *, false AS is_new FROM mart_patients
UNION ALL
SELECT patient_id, birth_date, last_name, first_name, true
FROM dim_patient SEMI JOIN cohort USING (patient_id) ANTI JOIN mart_patients USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_seq) = 1
