WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
),
fetched AS (
    SELECT src_seq, series_name, patient_id, date_trunc('second', time_stamp) AS taken, text_id,
           patient_id NOT IN (SELECT patient_id FROM mart_patients) OR NOT EXISTS (
               FROM dim_parameters_text d
               WHERE d.parameter_id = s.parameter_id AND d.text_id = s.text_id) AS orphan
    FROM fact_signal s JOIN series USING (parameter_id) SEMI JOIN cohort USING (patient_id)
    ANTI JOIN mart_lookup ON lookup_name = series_name AND lookup_code = text_id
    WHERE series_name <> 'gcs_score' AND text_id IS NOT NULL
)
SELECT src_seq, series_name, patient_id, taken AS time_stamp, text_id,
       CASE WHEN orphan THEN 'quarantined'
            WHEN EXISTS (FROM mart_consent m
                         WHERE m.series_name = f.series_name AND m.patient_id = f.patient_id
                           AND m.time_stamp IS NOT DISTINCT FROM taken) THEN 'already_stored'
            WHEN src_seq = min(src_seq) OVER (PARTITION BY series_name, patient_id, taken, orphan)
                THEN 'inserted'
            ELSE 'repeat' END AS outcome
FROM fetched f
