WITH edits AS (SELECT * FROM edit_events WHERE col_id = 'Registered'),
last_edit AS (
    SELECT patient_id, max(seq) AS last_seq, arg_max(coalesce(registered, ''), seq) AS decision
    FROM edits SEMI JOIN mart_patients USING (patient_id) GROUP BY patient_id
)
SELECT patient_id,
       coalesce(register_id, (SELECT coalesce(max(register_id), 0) FROM mart_register)
                             + count(*) FILTER (register_id IS NULL) OVER (ORDER BY last_seq)
       ) AS register_id,
       coalesce(decision, register_confirmed, '') AS register_confirmed,
       CASE WHEN mart_register.register_id IS NULL THEN 'inserted'
            WHEN decision IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM mart_register FULL JOIN last_edit USING (patient_id)
