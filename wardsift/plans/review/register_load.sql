SELECT patient_id, coalesce(register_confirmed, '') AS registered FROM mart_register
