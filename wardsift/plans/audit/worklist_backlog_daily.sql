WITH calendar AS (
    SELECT range::DATE AS report_day
    FROM range(DATE '2026-05-01', DATE '2027-01-01', INTERVAL 1 DAY)
),
entries AS (
    SELECT patient_id, min(admission_date)::DATE AS entry_day
    FROM mart_admissions WHERE admission_date >= TIMESTAMP '2026-05-01' GROUP BY patient_id
),
patient_days AS (
    SELECT report_day, entry_day, coalesce(arg_max_null(registered, seq), '') AS decision
    FROM calendar JOIN entries ON entry_day <= report_day
    LEFT JOIN edit_events e ON e.patient_id = entries.patient_id AND col_id = 'Registered'
        AND edited_at::DATE <= report_day
    GROUP BY report_day, entries.patient_id, entry_day
)
SELECT report_day, count(*) FILTER (entry_day = report_day) AS entered,
       count(*) FILTER (decision = '') AS pending, count(*) FILTER (decision = 'Ja') AS included,
       count(*) FILTER (decision = 'Nein') AS excluded
FROM calendar LEFT JOIN patient_days USING (report_day)
GROUP BY report_day
