WITH latest_admission AS (
    SELECT * FROM mart_admissions
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC) = 1
),
decided AS (
    SELECT mart_patients.*, coalesce(register_confirmed, '') AS registered
    FROM mart_patients LEFT JOIN mart_register USING (patient_id)
),
placed AS (
    SELECT registered, logical_unit_id, strftime(admission_date, '%Y-%m') AS admission_month
    FROM decided LEFT JOIN latest_admission USING (patient_id)
)
SELECT ['unit_month', 'unit', 'month', 'all'][grouping(logical_unit_id, admission_month) + 1]
           AS grain,
       logical_unit_id, admission_month, count(*) AS patients,
       count(*) FILTER (registered = '') AS pending,
       count(*) FILTER (registered = 'Ja') AS included,
       count(*) FILTER (registered = 'Nein') AS excluded,
       included / nullif(included + excluded, 0) AS inclusion_rate
FROM placed
GROUP BY CUBE (logical_unit_id, admission_month)
