WITH edits AS (
    SELECT DISTINCT patient_id, seq, coalesce(registered, '') AS decision, edited_at
    FROM edit_events WHERE col_id = 'Registered' AND patient_id IS NOT NULL
),
compared AS (
    SELECT *, lag(decision) OVER (PARTITION BY patient_id ORDER BY seq) AS earlier,
           row_number() OVER (PARTITION BY patient_id ORDER BY seq DESC) AS edits_to_go
    FROM edits
)
SELECT patient_id, row_number() OVER versions AS version_no, decision, seq AS from_seq,
       lead(seq) OVER versions AS to_seq, edited_at AS decided_at,
       edits_to_go - lead(edits_to_go, 1, 0) OVER versions AS edits,
       coalesce(decision IN ('Ja', 'Nein') AND earlier IN ('Ja', 'Nein'), false) AS is_reversal
FROM compared
WHERE decision IS DISTINCT FROM earlier
WINDOW versions AS (PARTITION BY patient_id ORDER BY seq)
