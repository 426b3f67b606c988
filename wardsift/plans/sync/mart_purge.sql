WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
earlier (table_name, patient_id) AS (
    SELECT 'mart_patients', patient_id FROM mart_patients
    UNION ALL SELECT 'mart_admissions', patient_id FROM mart_admissions
    UNION ALL SELECT 'mart_gcs_score', patient_id FROM mart_gcs_score
    UNION ALL SELECT 'mart_consent', patient_id FROM mart_consent
    UNION ALL SELECT 'mart_register', patient_id FROM mart_register
),
marked AS (
    SELECT *, patient_id NOT IN (FROM cohort) AS outside,
           patient_id NOT IN (FROM cohort) AND EXISTS (FROM cohort) AND patient_id NOT IN (
               SELECT patient_id FROM mart_register WHERE register_confirmed = 'Ja') AS purged
    FROM earlier
),
names (table_name) AS (
    VALUES ('mart_patients'), ('mart_admissions'), ('mart_gcs_score'), ('mart_consent'),
           ('mart_register')
)
SELECT table_name, count(*) FILTER (purged) AS removed_rows,
       count(DISTINCT patient_id) FILTER (purged) AS removed_patients,
       count(*) FILTER (NOT purged) AS stored,
       count(*) FILTER (outside AND NOT purged) AS retained_rows
FROM names LEFT JOIN marked USING (table_name)
GROUP BY table_name
