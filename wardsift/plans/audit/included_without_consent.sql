WITH entries AS (
    SELECT *, time_stamp = max(time_stamp) OVER (PARTITION BY patient_id, series_name) AS newest,
           series_name = 'general_consent' AND text_id = 1
           OR series_name = 'unit_consent' AND text_id IN (2, 4) AS gives
    FROM mart_consent WHERE time_stamp IS NOT NULL
)
SELECT patient_id,
       CASE WHEN count(*) FILTER (gives) > 0 THEN 'lapsed'
            WHEN count(consent_id) > 0 THEN 'never_given' ELSE 'no_record' END AS finding,
       max(text_id) FILTER (newest AND series_name = 'general_consent') AS general_code,
       max(text_id) FILTER (newest AND series_name = 'unit_consent') AS unit_code
FROM mart_register LEFT JOIN entries USING (patient_id)
WHERE register_confirmed = 'Ja'
GROUP BY patient_id
HAVING count(*) FILTER (newest AND gives) = 0
