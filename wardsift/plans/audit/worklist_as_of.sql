WITH moments (as_of) AS (
    FROM generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)
),
admitted AS (
    SELECT as_of, patient_id, max(admission_date) AS admission_date
    FROM moments JOIN mart_admissions ON admission_date <= as_of GROUP BY ALL
),
scored AS (
    SELECT as_of, patient_id, arg_max(gcs_value, time_stamp) AS gcs_latest
    FROM moments JOIN mart_gcs_score ON time_stamp <= as_of WHERE gcs_value IS NOT NULL GROUP BY ALL
),
decided AS (
    SELECT as_of, patient_id, arg_max_null(registered, seq) AS decision
    FROM moments JOIN edit_events ON edited_at <= as_of WHERE col_id = 'Registered' GROUP BY ALL
),
lists (registered, worklist) AS (VALUES ('', 'pending'), ('Ja', 'included'), ('Nein', 'excluded'))
SELECT as_of, patient_id, worklist, admission_date, gcs_latest
FROM admitted LEFT JOIN scored USING (as_of, patient_id) LEFT JOIN decided USING (as_of, patient_id)
JOIN lists ON registered = coalesce(decision, '')
