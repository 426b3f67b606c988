WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
)
SELECT patient_id, bool_or(parameter_id = 10480) AS general_given,
       bool_or(parameter_id = 25583) AS unit_given, min(time_stamp) AS first_given_at
FROM fact_signal SEMI JOIN cohort USING (patient_id)
WHERE parameter_id = 10480 AND text_id = 1 OR parameter_id = 25583 AND text_id IN (2, 4)
GROUP BY patient_id
