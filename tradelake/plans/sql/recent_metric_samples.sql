SELECT CAST(ROW_NUMBER() OVER (ORDER BY measured_at DESC, metric_id DESC) AS BIGINT) AS position,
       metric_id, metric_name, metric_value, measured_at AT TIME ZONE 'UTC' AS measured_at
FROM pipeline_metrics ORDER BY position LIMIT 200
