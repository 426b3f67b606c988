-- Eleven equal words among thirteen include four in a row, so those give all alignments to try.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS own FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS theirs
    FROM benchmark WHERE len(theirs) >= 7
),
own_runs AS (
    SELECT doc_id, unnest(range(1, len(own) - 2)) AS here,
           unnest([own[i:i + 3] FOR i IN range(1, len(own) - 2)]) AS run
    FROM texts
),
their_runs AS (
    SELECT item_id, theirs, unnest(range(1, len(theirs) - 2)) AS there,
           unnest([theirs[i:i + 3] FOR i IN range(1, len(theirs) - 2)]) AS run
    FROM items
),
alignments AS (
    SELECT DISTINCT doc_id, item_id, theirs, here - there AS shift
    FROM own_runs JOIN their_runs USING (run)
),
compared AS (
    SELECT doc_id, item_id,
           [if(i + shift > 0 AND own[i + shift] = theirs[i], 1, 0)
            FOR i IN range(1, len(theirs) + 1)] AS same
    FROM alignments JOIN texts USING (doc_id)
),
found AS (
    SELECT doc_id, list_sort(list_distinct(list(item_id))) AS items
    FROM compared
    WHERE list_max([list_sum(same[i:i + 12]) FOR i IN range(1, len(same))]) >= least(len(same), 11)
    GROUP BY doc_id
)
SELECT doc_id, items IS NOT NULL AS contaminated, coalesce(items, []) AS item_ids
FROM documents LEFT JOIN found USING (doc_id)
