SELECT patient_id FROM dim_patient WHERE addmission_date >= TIMESTAMP '2026-05-01'
INTERSECT
SELECT patient_id FROM dim_patient WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
INTERSECT
SELECT patient_id FROM fact_signal WHERE parameter_id = 25671 AND text_id = 1
