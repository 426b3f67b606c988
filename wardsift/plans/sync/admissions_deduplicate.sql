SELECT admission_id, patient_id, admission_date, social_security, logical_unit_id, bed_id,
       or_status, location_from_time, count(*) OVER stay - 1 AS copies_removed
FROM mart_admissions
WINDOW stay AS (PARTITION BY patient_id, admission_date)
QUALIFY admission_id = max(admission_id) OVER stay
