WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
)
SELECT patient_id, date_trunc('second', time_stamp) AS time_stamp,
       arg_max_null(signal_value, src_seq)::DOUBLE AS pressure, NULL::VARCHAR AS device_note
FROM fact_signal SEMI JOIN cohort USING (patient_id)
WHERE parameter_id = 5210
GROUP BY 1, 2
