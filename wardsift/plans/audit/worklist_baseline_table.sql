WITH latest_score AS (
    SELECT patient_id, max(time_stamp) AS gcs_latest_date,
           arg_max(gcs_value, time_stamp) FILTER (gcs_value IS NOT NULL) AS gcs_latest
    FROM mart_gcs_score GROUP BY patient_id
),
decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
),
aged AS (
    SELECT *, (2027 - year(birth_date) - (strftime(birth_date, '%m%d') > '0228')::INT)::INT AS age
    FROM decided LEFT JOIN latest_score USING (patient_id)
),
lists (registered, worklist) AS (VALUES ('', 'pending'), ('Ja', 'included'), ('Nein', 'excluded'))
SELECT worklist, count(patient_id) AS patients,
       avg(age) FILTER (age BETWEEN 0 AND 120) AS mean_age,
       stddev_samp(age) FILTER (age BETWEEN 0 AND 120) AS sd_age,
       count(gcs_latest) AS scored, count(*) FILTER (gcs_latest <= 8) AS severe,
       median(gcs_latest) AS median_gcs
FROM lists LEFT JOIN aged USING (registered)
GROUP BY worklist
