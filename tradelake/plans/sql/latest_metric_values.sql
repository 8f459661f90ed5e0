SELECT metric_name, arg_max(metric_value, (epoch_us(measured_at), metric_id)) AS metric_value,
       arg_max(measured_at AT TIME ZONE 'UTC', (epoch_us(measured_at), metric_id)) AS measured_at,
       arg_max(metric_id, (epoch_us(measured_at), metric_id)) AS metric_id
FROM pipeline_metrics GROUP BY metric_name ORDER BY metric_name COLLATE "C"
