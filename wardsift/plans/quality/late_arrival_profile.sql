WITH series (series_name, parameter_id) AS (
    VALUES ('gcs_score', 13736), ('general_consent', 10480), ('unit_consent', 25583)
),
lags AS (
    SELECT series_name, loaded_at::DATE AS load_day,
           date_diff('microsecond', time_stamp, loaded_at) / 1e6 AS lag_s
    FROM fact_signal JOIN series USING (parameter_id) WHERE lag_s IS NOT NULL
)
SELECT series_name, load_day, count(*) AS signals, count(*) FILTER (lag_s > 600) AS late_signals,
       count(*) FILTER (lag_s < 0) AS early_signals, median(lag_s) AS median_lag_s,
       max(lag_s) AS max_lag_s
FROM lags
GROUP BY ALL
