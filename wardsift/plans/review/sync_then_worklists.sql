WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
candidates AS (
    SELECT patient_id, time_stamp AS taken, gcs_value, NULL AS src_seq FROM mart_gcs_score
    UNION ALL
    SELECT patient_id, date_trunc('second', time_stamp), signal_value::DOUBLE, src_seq
    FROM fact_signal SEMI JOIN cohort USING (patient_id)
    LEFT JOIN sync_state ON query_name = 'gcs_score'
    WHERE parameter_id = 13736 AND (last_synced_at IS NULL
        OR time_stamp > date_trunc('second', last_synced_at - INTERVAL 10 MINUTE))
),
scores AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq NULLS FIRST) = 1
),
latest_score AS (
    SELECT patient_id, max(taken) AS gcs_latest_date,
           arg_max(gcs_value, taken) FILTER (gcs_value IS NOT NULL) AS gcs_latest
    FROM scores GROUP BY patient_id
),
lists (registered, worklist) AS (VALUES ('', 'pending'), ('Ja', 'included'), ('Nein', 'excluded'))
SELECT patient_id, worklist,
       row_number() OVER (PARTITION BY worklist ORDER BY gcs_latest NULLS LAST, patient_id)
           AS list_rank,
       patient_id NOT IN (SELECT patient_id FROM mart_patients) AS is_new,
       gcs_latest, gcs_latest_date
FROM (SELECT patient_id FROM mart_patients UNION SELECT patient_id FROM cohort)
LEFT JOIN latest_score USING (patient_id)
LEFT JOIN mart_register USING (patient_id)
JOIN lists ON registered = coalesce(register_confirmed, '')
