WITH r AS (SELECT DISTINCT * FROM worker_logs WHERE service = 'rollup-refresh-job')
SELECT CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'error') AS failures,
       (COUNT(*) - COUNT(*) FILTER (WHERE status = 'error')) / COUNT(*) AS success_rate,
       AVG(processing_time_ms) AS mean_ms, MAX(processing_time_ms) AS max_ms
FROM r GROUP BY 1
