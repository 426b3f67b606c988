WITH readings AS (
    SELECT patient_id, parameter_id, date_trunc('second', time_stamp) AS taken, signal_value
    FROM fact_signal
    WHERE parameter_id IN (13736, 4101, 4120, 4135, 4150, 5210) AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, parameter_id, taken ORDER BY src_seq) = 1
)
SELECT patient_id, parameter_id,
       (arg_max(signal_value, taken) FILTER (signal_value IS NOT NULL))::DOUBLE AS latest_value,
       max(taken) AS latest_time,
       coalesce(trunc(latest_value)::BIGINT || strftime(latest_time, ' (%d.%m.%Y %H:%M)'), '')
           AS display
FROM readings
GROUP BY patient_id, parameter_id
