WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
)
SELECT series_name, patient_id, date_trunc('second', time_stamp) AS time_stamp,
       arg_min_null(text_id, src_seq) FILTER (series_name <> 'gcs_score') AS text_id,
       arg_min_null(signal_value::DOUBLE, src_seq) FILTER (series_name = 'gcs_score') AS gcs_value
FROM fact_signal JOIN series USING (parameter_id) SEMI JOIN cohort USING (patient_id)
WHERE time_stamp IS NOT NULL
GROUP BY 1, 2, 3
