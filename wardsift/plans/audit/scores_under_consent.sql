SELECT score_id, s.patient_id, s.time_stamp,
       arg_max_null(text_id, c.time_stamp) FILTER (series_name = 'general_consent') AS general_code,
       arg_max_null(text_id, c.time_stamp) FILTER (series_name = 'unit_consent') AS unit_code,
       coalesce(general_code = 1 OR unit_code IN (2, 4), false) AS covered
FROM mart_gcs_score s
LEFT JOIN mart_consent c ON c.patient_id = s.patient_id AND c.time_stamp <= s.time_stamp
GROUP BY score_id, s.patient_id, s.time_stamp
