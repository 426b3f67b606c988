WITH diagnoses AS (
    SELECT patient_id, text_id AS current_code, time_stamp AS current_at,
           max(time_stamp) FILTER (text_id = 1) OVER (PARTITION BY patient_id) AS last_qualified_at
    FROM fact_signal WHERE parameter_id = 25671 AND text_id IS NOT NULL AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY time_stamp DESC, src_seq DESC) = 1
)
SELECT patient_id, last_qualified_at, current_code, current_at,
       coalesce(register_confirmed, '') AS registered
FROM diagnoses SEMI JOIN mart_patients USING (patient_id) LEFT JOIN mart_register USING (patient_id)
WHERE last_qualified_at IS NOT NULL AND current_code <> 1
