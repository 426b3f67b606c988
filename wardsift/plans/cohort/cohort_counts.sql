WITH met AS (
    SELECT patient_id,
           patient_id IN (SELECT patient_id FROM dim_patient
                          WHERE addmission_date >= TIMESTAMP '2026-05-01') AS by_date,
           patient_id IN (SELECT patient_id FROM dim_patient
                          WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)) AS by_unit,
           patient_id IN (SELECT patient_id FROM fact_signal
                          WHERE parameter_id = 25671 AND text_id = 1) AS by_diagnosis
    FROM (SELECT patient_id FROM dim_patient UNION SELECT patient_id FROM fact_signal)
),
flags AS (SELECT *, by_date AND by_unit AND by_diagnosis AS in_cohort FROM met)
SELECT 'date' AS criterion, 1 AS step_no, count(*) FILTER (by_date) AS patients,
       count(*) FILTER (by_date) AS remaining,
       count(*) FILTER (by_unit AND by_diagnosis) AS cohort_without
FROM flags
UNION ALL
SELECT 'unit', 2, count(*) FILTER (by_unit), count(*) FILTER (by_date AND by_unit),
       count(*) FILTER (by_date AND by_diagnosis)
FROM flags
UNION ALL
SELECT 'diagnosis', 3, count(*) FILTER (by_diagnosis), count(*) FILTER (in_cohort),
       count(*) FILTER (by_date AND by_unit)
FROM flags
UNION ALL
SELECT 'cohort', 4, count(*) FILTER (in_cohort), count(*) FILTER (in_cohort), NULL FROM flags
