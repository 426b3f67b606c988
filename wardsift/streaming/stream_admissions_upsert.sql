SELECT patient_id, date_trunc('second', addmission_date) AS admission_date, social_security,
       logical_unit_id, bed_id, or_status, src_seq AS last_seq, count(*) OVER stay AS versions
FROM dim_patient
WINDOW stay AS (PARTITION BY patient_id, date_trunc('second', addmission_date))
QUALIFY src_seq = max(src_seq) OVER stay
