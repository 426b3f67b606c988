SELECT score_id,
       row_number() OVER (ORDER BY time_stamp NULLS FIRST, patient_id, score_id) AS list_rank,
       patient_id, time_stamp, gcs_value
FROM mart_gcs_score
