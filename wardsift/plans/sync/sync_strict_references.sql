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
    SELECT 'patients' AS entity, patient_id, NULL::TIMESTAMP AS moment, false AS orphan
    FROM dim_patient SEMI JOIN cohort USING (patient_id)
    UNION ALL
    SELECT 'admissions', patient_id, addmission_date,
           logical_unit_id IS NOT NULL AND NOT EXISTS (
               FROM mart_lookup WHERE lookup_name = 'icu' AND lookup_code = logical_unit_id)
           OR or_status IS NOT NULL AND NOT EXISTS (
               FROM mart_lookup WHERE lookup_name = 'orstatus' AND lookup_code = or_status)
    FROM dim_patient SEMI JOIN cohort USING (patient_id)
    UNION ALL
    SELECT series_name, patient_id, time_stamp,
           series_name <> 'gcs_score' AND text_id IS NOT NULL AND NOT EXISTS (
               FROM mart_lookup WHERE lookup_name = series_name AND lookup_code = text_id)
    FROM fact_signal JOIN series USING (parameter_id) SEMI JOIN cohort USING (patient_id)
),
steps (entity, step_no) AS (
    VALUES ('patients', 1), ('admissions', 2), ('general_consent', 3), ('unit_consent', 4),
           ('gcs_score', 5)
),
counted AS (
    SELECT entity, step_no, count(*) FILTER (orphan) AS orphans,
           count(DISTINCT (patient_id, date_trunc('second', moment))) FILTER (NOT orphan) AS n_keys,
           coalesce(min(step_no) FILTER (orphans > 0) OVER (), 6) AS failed_step
    FROM steps LEFT JOIN fetched USING (entity)
    GROUP BY entity, step_no
)
SELECT entity, step_no,
       CASE WHEN step_no < failed_step THEN 'committed'
            WHEN step_no = failed_step THEN 'failed' ELSE 'skipped' END AS outcome,
       CASE WHEN step_no <= failed_step THEN orphans END AS orphan_rows,
       if(step_no < failed_step, n_keys, 0) AS stored
FROM counted
WHERE EXISTS (FROM cohort)
