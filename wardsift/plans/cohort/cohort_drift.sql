WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
drifted AS (
    SELECT patient_id, 'joined' AS drift FROM cohort ANTI JOIN mart_patients USING (patient_id)
    UNION ALL
    SELECT patient_id, if(patient_id IN (SELECT patient_id FROM dim_patient), 'left', 'deleted')
    FROM mart_patients ANTI JOIN cohort USING (patient_id)
)
SELECT patient_id, drift, count(score_id) AS stored_scores
FROM drifted LEFT JOIN mart_gcs_score USING (patient_id)
GROUP BY ALL
