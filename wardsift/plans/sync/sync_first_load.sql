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
entities (entity) AS (
    SELECT series_name FROM series UNION ALL VALUES ('patients'), ('admissions')
)
SELECT entity, count(patient_id) AS fetched, count(*) FILTER (orphan) AS quarantined,
       count(DISTINCT (patient_id, date_trunc('second', moment))) FILTER (NOT orphan) AS stored,
       CASE WHEN entity NOT IN ('patients', 'admissions')
            THEN coalesce(max(moment), TIMESTAMP '2027-01-01') END AS last_synced_at
FROM entities LEFT JOIN fetched USING (entity)
WHERE EXISTS (FROM cohort)
GROUP BY entity
