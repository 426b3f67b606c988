WITH entries AS (
    SELECT *, dense_rank() OVER (PARTITION BY series_name, patient_id ORDER BY time_stamp)
              - dense_rank() OVER (
                  PARTITION BY series_name, patient_id, text_id ORDER BY time_stamp) AS island
    FROM mart_consent WHERE time_stamp IS NOT NULL
),
periods AS (
    SELECT series_name, patient_id, text_id, min(time_stamp) AS valid_from, count(*) AS entries
    FROM entries GROUP BY series_name, patient_id, text_id, island
)
SELECT series_name, patient_id, valid_from,
       lead(valid_from) OVER (PARTITION BY series_name, patient_id ORDER BY valid_from) AS valid_to,
       text_id, code_text, entries
FROM periods LEFT JOIN mart_lookup ON lookup_name = series_name AND lookup_code = text_id
