WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
coded (lookup_name, src_seq, patient_id, missing_code, reload_helps) AS (
    SELECT 'icu', src_seq, patient_id, logical_unit_id,
           logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
           AND EXISTS (FROM dim_logical_unit u WHERE u.logical_unit_id = p.logical_unit_id)
    FROM dim_patient p
    UNION ALL
    SELECT 'orstatus', src_seq, patient_id, or_status, false FROM dim_patient
    UNION ALL
    SELECT if(parameter_id = 10480, 'general_consent', 'unit_consent'), src_seq, patient_id,
           text_id, EXISTS (FROM dim_parameters_text d
                            WHERE d.parameter_id = s.parameter_id AND d.text_id = s.text_id)
    FROM fact_signal s WHERE parameter_id IN (10480, 25583)
)
SELECT * FROM coded SEMI JOIN cohort USING (patient_id)
ANTI JOIN mart_lookup m ON m.lookup_name = coded.lookup_name AND lookup_code = missing_code
WHERE missing_code IS NOT NULL
