WITH cohort AS (
    SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
),
last_edit AS (
    SELECT patient_id, arg_max(coalesce(registered, ''), seq) AS decision
    FROM edit_events WHERE col_id = 'Registered' GROUP BY patient_id
),
first_version AS (
    SELECT patient_id, last_name, first_name FROM dim_patient
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_seq) = 1
),
last_stay AS (
    SELECT patient_id, date_trunc('second', addmission_date) AS admission_date, social_security,
           logical_unit_id
    FROM dim_patient
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, src_seq DESC) = 1
),
units AS (
    SELECT logical_unit_id, arg_max_null(logical_unit_name, src_seq) AS icu FROM dim_logical_unit
    WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69) GROUP BY logical_unit_id
),
readings AS (
    SELECT patient_id, date_trunc('second', time_stamp) AS taken, signal_value::DOUBLE AS gcs_value
    FROM fact_signal WHERE parameter_id = 13736 AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq) = 1
),
latest_score AS (
    SELECT patient_id, arg_max(gcs_value, taken) AS gcs_latest
    FROM readings WHERE gcs_value IS NOT NULL GROUP BY patient_id
)
SELECT patient_id, row_number() OVER (ORDER BY gcs_latest NULLS LAST, patient_id) AS list_rank,
       last_name, first_name, admission_date, social_security, icu, gcs_latest
FROM cohort JOIN first_version USING (patient_id) JOIN last_stay USING (patient_id)
LEFT JOIN units USING (logical_unit_id)
LEFT JOIN latest_score USING (patient_id)
LEFT JOIN last_edit USING (patient_id)
WHERE coalesce(decision, '') = ''
