WITH latest_admission AS (
    SELECT * FROM mart_admissions
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC) = 1
),
latest_score AS (
    SELECT patient_id, max(time_stamp) AS gcs_latest_date,
           arg_max(gcs_value, time_stamp) FILTER (gcs_value IS NOT NULL) AS gcs_latest
    FROM mart_gcs_score GROUP BY patient_id
),
latest_consent AS (
    SELECT patient_id, series_name, code_text
    FROM mart_consent LEFT JOIN mart_lookup ON lookup_name = series_name AND lookup_code = text_id
    WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, series_name ORDER BY time_stamp DESC) = 1
)
SELECT p.patient_id, birth_date, last_name, first_name, social_security,
       strftime(admission_date, '%Y-%m-%d') AS admission_day, bed_id,
       units.code_text AS icu, statuses.code_text AS status, gcs_latest, gcs_latest_date,
       g.code_text AS consent_general, u.code_text AS consent_unit,
       (2027 - year(birth_date) - (strftime(birth_date, '%m%d') > '0228')::INT)::INT AS age,
       coalesce(trunc(gcs_latest)::HUGEINT || strftime(gcs_latest_date, ' (%d.%m.%Y %H:%M)'), '')
           AS gcs_display,
       admission_date, strftime(admission_date, '%d.%m.%Y') AS admission_display
FROM mart_patients p
LEFT JOIN latest_admission USING (patient_id)
LEFT JOIN latest_score USING (patient_id)
LEFT JOIN mart_lookup units ON units.lookup_name = 'icu' AND units.lookup_code = logical_unit_id
LEFT JOIN mart_lookup statuses
    ON statuses.lookup_name = 'orstatus' AND statuses.lookup_code = or_status
LEFT JOIN latest_consent g ON g.patient_id = p.patient_id AND g.series_name = 'general_consent'
LEFT JOIN latest_consent u ON u.patient_id = p.patient_id AND u.series_name = 'unit_consent'
