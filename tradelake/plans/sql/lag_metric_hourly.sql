SELECT date_trunc('hour', measured_at AT TIME ZONE 'UTC') AS hour_start, COUNT(*) AS samples,
       MIN(metric_value) AS min_lag, AVG(metric_value) AS mean_lag, MAX(metric_value) AS max_lag,
       arg_max(metric_value, (epoch_us(measured_at), metric_id)) AS latest_lag
FROM pipeline_metrics WHERE metric_name = 'processing_lag_seconds' GROUP BY 1
