WITH checked AS (
    SELECT src_seq, patient_id, parameter_id, parameter_id = 13736 AS is_score, unnest([
        CASE WHEN time_stamp IS NULL THEN 'no_time' END,
        CASE WHEN if(is_score, signal_value IS NULL, text_id IS NULL) THEN 'no_value' END,
        CASE WHEN is_score AND (signal_value NOT BETWEEN 3 AND 15 OR signal_value % 1 <> 0)
             THEN 'off_scale' END,
        CASE WHEN NOT is_score AND text_id IS NOT NULL AND NOT EXISTS (
                 FROM dim_parameters_text d
                 WHERE d.parameter_id = s.parameter_id AND d.text_id = s.text_id)
             THEN 'unknown_code' END,
        CASE WHEN patient_id NOT IN (SELECT patient_id FROM dim_patient) THEN 'unknown_patient' END
    ]) AS problem
    FROM fact_signal s WHERE parameter_id IN (13736, 10480, 25583)
)
SELECT src_seq, problem, patient_id, parameter_id FROM checked WHERE problem IS NOT NULL
