SELECT patient_id, date_met_at, unit_met_at, diagnosis_met_at,
       CASE WHEN date_met_at IS NOT NULL AND unit_met_at IS NOT NULL
                 AND diagnosis_met_at IS NOT NULL
            THEN greatest(date_met_at, unit_met_at, diagnosis_met_at) END AS entered_at
FROM (SELECT patient_id, min(loaded_at) AS date_met_at FROM dim_patient
      WHERE addmission_date >= TIMESTAMP '2026-05-01' GROUP BY ALL)
JOIN (SELECT patient_id, min(loaded_at) AS unit_met_at FROM dim_patient
      WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69) GROUP BY ALL) USING (patient_id)
JOIN (SELECT patient_id, min(loaded_at) AS diagnosis_met_at FROM fact_signal
      WHERE parameter_id = 25671 AND text_id = 1 GROUP BY ALL) USING (patient_id)
