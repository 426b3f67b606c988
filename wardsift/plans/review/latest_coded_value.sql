WITH newest AS (
    SELECT patient_id, parameter_id, date_trunc('second', time_stamp) AS latest_time, text_id
    FROM fact_signal SEMI JOIN dim_parameters_text USING (parameter_id)
    WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, parameter_id ORDER BY latest_time DESC, src_seq) = 1
),
wording AS (
    SELECT parameter_id, text_id, arg_max_null(code_text, src_seq) AS code_text
    FROM dim_parameters_text GROUP BY ALL
)
SELECT newest.*, code_text FROM newest LEFT JOIN wording USING (parameter_id, text_id)
