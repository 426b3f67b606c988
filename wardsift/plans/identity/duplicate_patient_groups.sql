WITH RECURSIVE records AS (
    SELECT DISTINCT patient_id, nullif(lower(trim(social_security, ' ')), '') AS case_number,
           nullif(lower(trim(last_name, ' ')), '') AS surname,
           nullif(lower(trim(first_name, ' ')), '') AS given_name,
           nullif(birth_date, DATE '1900-01-01') AS born
    FROM dim_patient
),
links (a, b) AS (
    SELECT patient_id, min(patient_id) OVER (PARTITION BY case_number)
    FROM records WHERE case_number IS NOT NULL
    UNION
    SELECT patient_id, min(patient_id) OVER (PARTITION BY surname, given_name, born)
    FROM records WHERE surname IS NOT NULL AND given_name IS NOT NULL AND born IS NOT NULL
),
reached (origin, patient_id) AS (
    SELECT patient_id, patient_id FROM records ANTI JOIN links ON a = patient_id AND b < a
    UNION
    SELECT origin, b FROM reached
    JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = patient_id AND b > origin
)
SELECT patient_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY patient_id
