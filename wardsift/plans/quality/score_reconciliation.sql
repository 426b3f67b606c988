WITH readings AS (
    SELECT patient_id, date_trunc('second', time_stamp) AS taken, signal_value::DOUBLE AS gcs_value
    FROM fact_signal WHERE parameter_id = 13736 AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq) = 1
),
stored AS (
    SELECT DISTINCT patient_id, time_stamp AS taken, gcs_value
    FROM mart_gcs_score WHERE time_stamp IS NOT NULL
),
compared AS (
    SELECT patient_id, taken AS time_stamp,
           CASE WHEN stored.taken IS NULL THEN 'missing' WHEN readings.taken IS NULL THEN 'extra'
                WHEN readings.gcs_value IS DISTINCT FROM stored.gcs_value THEN 'changed'
           END AS finding,
           readings.gcs_value AS source_value, stored.gcs_value AS stored_value
    FROM readings FULL JOIN stored USING (patient_id, taken)
)
SELECT * FROM compared SEMI JOIN mart_patients USING (patient_id)
WHERE finding IS NOT NULL
  AND NOT EXISTS (FROM sync_state WHERE query_name = 'gcs_score' AND time_stamp > last_synced_at)
