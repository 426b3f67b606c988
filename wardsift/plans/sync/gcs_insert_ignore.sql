WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
fetched AS (
    SELECT src_seq, patient_id, date_trunc('second', time_stamp) AS taken, signal_value
    FROM fact_signal SEMI JOIN cohort USING (patient_id)
    LEFT JOIN sync_state ON query_name = 'gcs_score'
    WHERE parameter_id = 13736 AND (last_synced_at IS NULL
        OR time_stamp > date_trunc('second', last_synced_at - INTERVAL 10 MINUTE))
)
SELECT patient_id, time_stamp, score_id, gcs_value, false AS is_new FROM mart_gcs_score
UNION ALL
SELECT patient_id, taken,
       (SELECT coalesce(max(score_id), 0) FROM mart_gcs_score)
           + row_number() OVER (ORDER BY src_seq),
       signal_value::DOUBLE, true
FROM (
    FROM fetched f ANTI JOIN mart_gcs_score m
        ON m.patient_id = f.patient_id AND m.time_stamp IS NOT DISTINCT FROM taken
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq) = 1
)
