WITH series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
),
polled AS (
    SELECT series_name, patient_id, time_stamp,
           time_bucket(INTERVAL 15 MINUTE, loaded_at - INTERVAL 1 MICROSECOND) AS poll
    FROM fact_signal JOIN series USING (parameter_id)
    WHERE time_stamp IS NOT NULL AND loaded_at IS NOT NULL
),
with_cursor AS (
    SELECT *, max(time_stamp) OVER (
        PARTITION BY series_name ORDER BY poll
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS cursor_at
    FROM polled
),
tried AS (
    SELECT series_name, patient_id, overlap_minutes,
           time_stamp <= date_trunc('second', cursor_at - to_minutes(overlap_minutes)) AS lost
    FROM (SELECT *, unnest([0, 10, 30, 60, 240, 1440]) AS overlap_minutes FROM with_cursor)
)
SELECT series_name, overlap_minutes, count(*) AS signals, count(*) FILTER (lost) AS lost_signals,
       count(DISTINCT patient_id) FILTER (lost) AS patients_affected
FROM tried
GROUP BY ALL
