WITH series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
)
SELECT src_seq, series_name, patient_id, date_trunc('second', time_stamp) AS time_stamp,
       CASE WHEN series_name <> 'gcs_score' THEN text_id END AS text_id,
       CASE WHEN series_name = 'gcs_score' THEN signal_value::DOUBLE END AS gcs_value
FROM fact_signal JOIN series USING (parameter_id)
