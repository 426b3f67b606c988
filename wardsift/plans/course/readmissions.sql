WITH stays AS (
    SELECT patient_id, date_trunc('second', addmission_date) AS admission_date,
           arg_max_null(logical_unit_id, src_seq) AS logical_unit_id
    FROM dim_patient WHERE addmission_date IS NOT NULL GROUP BY 1, 2
)
SELECT patient_id, admission_date, row_number() OVER in_order AS stay_no, logical_unit_id,
       lag(admission_date) OVER in_order AS previous_date,
       lag(logical_unit_id) OVER in_order AS previous_unit_id,
       (admission_date::DATE - previous_date::DATE)::INT AS days_between,
       coalesce(register_confirmed, '') AS registered
FROM stays LEFT JOIN mart_register USING (patient_id)
WINDOW in_order AS (PARTITION BY patient_id ORDER BY admission_date)
QUALIFY stay_no > 1
