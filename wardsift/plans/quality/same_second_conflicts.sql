WITH series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
),
readings AS (
    SELECT series_name, patient_id, date_trunc('second', time_stamp) AS taken, src_seq,
           if(series_name = 'gcs_score', signal_value, text_id) AS reading
    FROM fact_signal JOIN series USING (parameter_id) WHERE time_stamp IS NOT NULL
)
SELECT series_name, patient_id, taken AS time_stamp, count(*) AS readings,
       count(DISTINCT reading) + bool_or(reading IS NULL)::INT AS distinct_values,
       arg_min_null(reading, src_seq)::DOUBLE AS kept_value,
       arg_max_null(reading, src_seq)::DOUBLE AS newest_value
FROM readings
GROUP BY series_name, patient_id, taken
HAVING distinct_values > 1
