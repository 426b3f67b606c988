WITH readings AS (
    SELECT patient_id, date_trunc('second', time_stamp) AS taken, signal_value::DOUBLE AS gcs_value
    FROM fact_signal WHERE parameter_id = 13736 AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq) = 1
),
latest_score AS (
    SELECT patient_id, arg_max(gcs_value, taken) AS gcs_latest
    FROM readings WHERE gcs_value IS NOT NULL GROUP BY patient_id
),
last_edit AS (
    SELECT patient_id, arg_max(coalesce(registered, ''), seq) AS decision
    FROM edit_events WHERE col_id = 'Registered' GROUP BY patient_id
),
lists (registered, worklist) AS (VALUES ('', 'pending'), ('Ja', 'included'), ('Nein', 'excluded'))
SELECT patient_id, worklist,
       row_number() OVER (PARTITION BY worklist ORDER BY gcs_latest NULLS LAST, patient_id)
           AS list_rank,
       gcs_latest
FROM mart_patients LEFT JOIN latest_score USING (patient_id)
LEFT JOIN mart_register USING (patient_id) LEFT JOIN last_edit USING (patient_id)
JOIN lists ON registered = coalesce(decision, register_confirmed, '')
