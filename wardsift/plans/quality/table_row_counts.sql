WITH names AS (
    SELECT unnest(['patients', 'admissions', 'gcs_score', 'general_consent', 'unit_consent',
                   'register', 'sync_state', 'icu_master', 'orstatus_master',
                   'general_consent_master', 'unit_consent_master']) AS table_name
),
stored (found_in) AS (
    SELECT 'patients' FROM mart_patients
    UNION ALL SELECT 'admissions' FROM mart_admissions
    UNION ALL SELECT 'gcs_score' FROM mart_gcs_score
    UNION ALL SELECT series_name FROM mart_consent WHERE series_name LIKE '%consent'
    UNION ALL SELECT 'register' FROM mart_register
    UNION ALL SELECT 'sync_state' FROM sync_state
    UNION ALL SELECT lookup_name || '_master' FROM mart_lookup
)
SELECT table_name, count(found_in) AS row_count,
       row_number() OVER (ORDER BY table_name) AS list_rank
FROM names LEFT JOIN stored ON found_in = table_name
GROUP BY table_name
