WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
fetched AS (
    SELECT src_seq, patient_id, social_security,
           date_trunc('second', addmission_date) AS admission_date,
           logical_unit_id, bed_id, or_status,
           CASE WHEN regexp_full_match(location_from_time,
               '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})? [+-]\d\d:\d\d')
                THEN try_cast(location_from_time[:19] AS TIMESTAMP) END AS location_from_time
    FROM dim_patient SEMI JOIN cohort USING (patient_id)
),
winners AS (
    SELECT * FROM fetched
    QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date ORDER BY src_seq DESC) = 1
)
SELECT coalesce(admission_id, (SELECT coalesce(max(admission_id), 0) FROM mart_admissions)
                              + count(*) FILTER (admission_id IS NULL) OVER (ORDER BY src_seq)
       ) AS admission_id,
       w.patient_id, w.admission_date, w.social_security, w.logical_unit_id, w.bed_id, w.or_status,
       w.location_from_time, if(m.admission_id IS NULL, 'inserted', 'updated') AS outcome
FROM winners w LEFT JOIN mart_admissions m
    ON m.patient_id = w.patient_id AND m.admission_date IS NOT DISTINCT FROM w.admission_date
UNION ALL BY NAME
SELECT m.*, 'kept' AS outcome
FROM mart_admissions m ANTI JOIN winners w
    ON m.patient_id = w.patient_id AND m.admission_date IS NOT DISTINCT FROM w.admission_date
