WITH readings AS (
    SELECT *, date_trunc('second', time_stamp) AS taken
    FROM fact_signal WHERE parameter_id IN (13736, 10480, 25583) AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, parameter_id, taken ORDER BY src_seq) = 1
)
SELECT patient_id,
       arg_max(signal_value::DOUBLE, taken)
           FILTER (parameter_id = 13736 AND signal_value IS NOT NULL) AS gcs_latest,
       max(taken) FILTER (parameter_id = 13736) AS gcs_latest_date,
       arg_max_null(text_id, taken) FILTER (parameter_id = 10480) AS general_code,
       arg_max_null(text_id, taken) FILTER (parameter_id = 25583) AS unit_code
FROM readings
GROUP BY patient_id
