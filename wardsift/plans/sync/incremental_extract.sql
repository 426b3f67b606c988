WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
),
cutoffs AS (
    SELECT series.*, date_trunc('second', last_synced_at - INTERVAL 10 MINUTE) AS cutoff
    FROM series LEFT JOIN sync_state ON query_name = series_name
)
SELECT src_seq, series_name, patient_id, time_stamp, text_id, signal_value, cutoff
FROM fact_signal JOIN cutoffs USING (parameter_id) SEMI JOIN cohort USING (patient_id)
WHERE cutoff IS NULL OR time_stamp > cutoff
