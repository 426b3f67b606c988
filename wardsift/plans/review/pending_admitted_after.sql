WITH decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
)
SELECT patient_id, strftime(max(admission_date), '%Y-%m-%d') AS admission_day,
       strftime(max(admission_date), '%d.%m.%Y') AS admission_display
FROM decided JOIN mart_admissions USING (patient_id)
WHERE registered = ''
GROUP BY patient_id
HAVING max(admission_date) >= TIMESTAMP '2026-07-16'
