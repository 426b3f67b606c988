WITH newest AS (
    SELECT * FROM dim_patient
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_seq DESC) = 1
),
compared AS (
    SELECT patient_id, unnest(['last_name', 'first_name', 'birth_date']) AS column_name,
           unnest([m.last_name, m.first_name, m.birth_date::VARCHAR]) AS stored_text,
           unnest([n.last_name, n.first_name, n.birth_date::VARCHAR]) AS source_text
    FROM mart_patients m JOIN newest n USING (patient_id)
)
SELECT * FROM compared WHERE stored_text IS DISTINCT FROM source_text
