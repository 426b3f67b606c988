WITH readings AS (
    SELECT patient_id, date_trunc('second', time_stamp) AS taken, signal_value::DOUBLE AS gcs_value
    FROM fact_signal WHERE parameter_id = 13736 AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, taken ORDER BY src_seq) = 1
)
SELECT patient_id, taken AS time_stamp, gcs_value, lag(taken) OVER in_order AS previous_time,
       lag(gcs_value) OVER in_order AS previous_value, previous_value - gcs_value AS points_lost
FROM readings
WHERE gcs_value BETWEEN 3 AND 15
WINDOW in_order AS (PARTITION BY patient_id ORDER BY taken)
QUALIFY points_lost >= 2 AND taken <= previous_time + INTERVAL 24 HOUR
