WITH decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
),
filtered AS (
    SELECT *, lower(coalesce(last_name, '')) AS folded, unnest([
        CASE WHEN folded LIKE '%lv%' THEN 'contains' END,
        CASE WHEN folded NOT LIKE '%lv%' THEN 'not_contains' END,
        CASE WHEN folded = 'unbekannt' THEN 'equals' END,
        CASE WHEN folded <> 'unbekannt' THEN 'not_equal' END,
        CASE WHEN folded LIKE 'd%' THEN 'starts_with' END,
        CASE WHEN folded LIKE '%bach' THEN 'ends_with' END,
        CASE WHEN folded LIKE 'd%' OR folded LIKE '%bach' THEN 'either' END,
        CASE WHEN folded LIKE 'd%' AND folded NOT LIKE '%lv%' THEN 'both' END,
        CASE WHEN trim(folded, ' ') = '' THEN 'blank' END,
        CASE WHEN trim(folded, ' ') <> '' THEN 'not_blank' END
    ]) AS filter_name
    FROM decided WHERE registered IN ('Ja', 'Nein')
)
SELECT filter_name, patient_id, registered, last_name FROM filtered WHERE filter_name IS NOT NULL
