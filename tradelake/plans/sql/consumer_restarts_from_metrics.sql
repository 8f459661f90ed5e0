WITH s AS (
  SELECT metric_id, measured_at AT TIME ZONE 'UTC' AS measured_at, metric_value,
         LAG(metric_value) OVER (ORDER BY measured_at, metric_id) AS prev
  FROM pipeline_metrics WHERE metric_name = 'events_processed_total')
SELECT metric_id, measured_at AS restarted_at, prev AS count_before, metric_value AS count_after
FROM s WHERE metric_value < prev
