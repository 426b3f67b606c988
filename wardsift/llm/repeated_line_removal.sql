WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents WHERE text <> '')
),
filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines WHERE bare <> ''
),
windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER own AS last_line,
           [bare, lead(bare) OVER own, lead(bare, 2) OVER own] AS content
    FROM filled
    WINDOW own AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_line IS NOT NULL
),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no, true AS gone
    FROM (FROM windows QUALIFY rank() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text,
       count(line) AS n_lines, count(gone) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
