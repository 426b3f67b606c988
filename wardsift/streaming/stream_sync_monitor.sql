WITH series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
)
SELECT series_name, time_bucket(INTERVAL 15 MINUTE, loaded_at) AS period_start,
       count(*) AS signals, count(*) FILTER (time_stamp IS NULL) AS undated_signals,
       count(*) FILTER (loaded_at > time_stamp + INTERVAL 10 MINUTE) AS late_signals,
       max(time_stamp) AS newest_time
FROM fact_signal JOIN series USING (parameter_id)
WHERE loaded_at IS NOT NULL
GROUP BY ALL
