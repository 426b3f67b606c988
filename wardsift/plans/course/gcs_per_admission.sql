WITH assigned AS (
    SELECT admission_id, time_stamp, gcs_value
    FROM mart_gcs_score JOIN mart_admissions USING (patient_id)
    WHERE admission_date <= time_stamp AND gcs_value BETWEEN 3 AND 15
    QUALIFY row_number() OVER (
        PARTITION BY score_id ORDER BY admission_date DESC, admission_id DESC) = 1
)
SELECT admission_id, patient_id, count(gcs_value) AS scores,
       arg_min(gcs_value, time_stamp) AS gcs_first, arg_max(gcs_value, time_stamp) AS gcs_last,
       min(gcs_value) FILTER (time_stamp < admission_date + INTERVAL 24 HOUR) AS gcs_lowest_24h,
       CASE WHEN gcs_lowest_24h <= 8 THEN 'severe' WHEN gcs_lowest_24h <= 12 THEN 'moderate'
            WHEN gcs_lowest_24h > 12 THEN 'mild' END AS severity
FROM mart_admissions LEFT JOIN assigned USING (admission_id)
WHERE admission_date IS NOT NULL
GROUP BY admission_id, patient_id
