WITH edits AS (
    SELECT DISTINCT seq, patient_id, session_id, grid_name, coalesce(registered, '') AS decision
    FROM edit_events WHERE col_id = 'Registered' AND patient_id IS NOT NULL
)
SELECT *, lag(seq) OVER own AS previous_seq, lag(session_id) OVER own AS previous_session_id,
       lag(decision) OVER own AS previous_decision, lead(seq) OVER own IS NULL AS is_current
FROM edits
WINDOW own AS (PARTITION BY patient_id ORDER BY seq)
QUALIFY decision <> previous_decision AND session_id <> previous_session_id
    AND grid_name <> CASE previous_decision
        WHEN 'Ja' THEN 'included' WHEN 'Nein' THEN 'excluded' WHEN '' THEN 'pending' END
