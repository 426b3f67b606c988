WITH readings AS (
    SELECT patient_id, date_trunc('second', time_stamp) AS taken, signal_value::DOUBLE AS gcs_value
    FROM fact_signal WHERE parameter_id = 13736 AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq) = 1
),
scores AS (
    SELECT *, lag(taken) OVER (PARTITION BY patient_id ORDER BY taken) AS previous_time
    FROM readings WHERE gcs_value BETWEEN 3 AND 15
)
SELECT patient_id, taken::DATE AS score_day, count(*) AS scores, min(gcs_value) AS gcs_lowest,
       max(gcs_value) AS gcs_highest, avg(gcs_value) AS gcs_mean,
       arg_max(gcs_value, taken) AS gcs_last,
       max(date_diff('second', previous_time, taken)) AS longest_gap_s
FROM scores
GROUP BY ALL
