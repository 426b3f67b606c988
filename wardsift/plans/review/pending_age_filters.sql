WITH decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
),
filtered AS (
    SELECT patient_id,
           (2027 - year(birth_date) - (strftime(birth_date, '%m%d') > '0228')::INT)::INT AS age,
           unnest([
               CASE WHEN age = 70 THEN 'equals' END,
               CASE WHEN age <> 70 THEN 'not_equal' END,
               CASE WHEN age < 18 THEN 'less' END,
               CASE WHEN age <= 30 THEN 'at_most' END,
               CASE WHEN age > 80 THEN 'greater' END,
               CASE WHEN age >= 65 THEN 'at_least' END,
               CASE WHEN age > 18 AND age < 65 THEN 'in_range' END
           ]) AS filter_name
    FROM decided WHERE registered = ''
)
SELECT filter_name, patient_id, age FROM filtered WHERE filter_name IS NOT NULL
