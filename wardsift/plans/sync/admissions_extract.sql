WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
)
SELECT src_seq, patient_id, social_security,
       date_trunc('second', addmission_date) AS admission_date,
       logical_unit_id, bed_id, or_status,
       CASE WHEN regexp_full_match(location_from_time,
               '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})? [+-]\d\d:\d\d')
            THEN try_cast(location_from_time[:19] AS TIMESTAMP) END AS location_from_time
FROM dim_patient SEMI JOIN cohort USING (patient_id)
