WITH last_edit AS (
    SELECT patient_id, arg_max(coalesce(registered, ''), seq) AS decision
    FROM edit_events WHERE col_id = 'Registered' GROUP BY patient_id
),
lists (registered, worklist) AS (VALUES ('', 'pending'), ('Ja', 'included'), ('Nein', 'excluded')),
placed AS (
    SELECT coalesce(earlier.worklist, 'unlisted') AS was_on,
           coalesce(later.worklist, 'unlisted') AS is_on
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
    LEFT JOIN last_edit USING (patient_id)
    LEFT JOIN lists earlier ON earlier.registered = coalesce(register_confirmed, '')
    LEFT JOIN lists later ON later.registered = coalesce(decision, register_confirmed, '')
)
SELECT worklist, (SELECT count(*) FROM placed WHERE was_on = worklist) AS patients_before,
       (SELECT count(*) FROM placed WHERE is_on = worklist) AS patients
FROM (SELECT worklist FROM lists UNION ALL SELECT 'unlisted')
