WITH decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
)
SELECT count(*) AS patients, count(*) FILTER (registered = '') AS pending,
       count(*) FILTER (registered = 'Ja') AS included,
       count(*) FILTER (registered = 'Nein') AS excluded,
       count(*) FILTER (registered NOT IN ('', 'Ja', 'Nein')) AS unlisted
FROM decided
