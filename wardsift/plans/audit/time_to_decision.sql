WITH starts AS (
    SELECT * FROM mart_admissions WHERE admission_date >= TIMESTAMP '2026-05-01'
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date, admission_id DESC) = 1
),
waits AS (
    SELECT logical_unit_id, date_diff('microsecond', admission_date, (
        SELECT min(edited_at) FROM edit_events e
        WHERE e.patient_id = starts.patient_id AND edited_at >= admission_date
          AND col_id = 'Registered' AND registered IN ('Ja', 'Nein'))) / 3.6e9 AS wait
    FROM starts
)
SELECT logical_unit_id, count(*) AS patients, count(wait) AS decided,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM waits
GROUP BY logical_unit_id
