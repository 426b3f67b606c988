WITH readings AS (
    SELECT patient_id, date_trunc('second', time_stamp) AS taken, signal_value::DOUBLE AS gcs_value
    FROM fact_signal WHERE parameter_id = 13736 AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq) = 1
),
scores AS (
    SELECT *, min(taken) FILTER (gcs_value > 8) OVER (PARTITION BY patient_id ORDER BY taken DESC)
                  AS recovered_at
    FROM readings WHERE gcs_value BETWEEN 3 AND 15
)
SELECT patient_id, min(taken) AS started_at, max(taken) AS last_severe_at, recovered_at,
       count(*) AS scores, min(gcs_value) AS gcs_lowest
FROM scores
WHERE gcs_value <= 8
GROUP BY ALL
