WITH runs AS (SELECT path, 'loadtest-' || CAST(expected_size AS VARCHAR) || '-' || run_stamp || '-' AS prefix FROM load_runs),
logs AS (SELECT DISTINCT * FROM worker_logs WHERE service = 'trade-push-worker' AND status = 'ok'),
m AS (SELECT r.path, l.processing_time_ms AS v FROM runs r JOIN logs l ON starts_with(l.event_id, r.prefix)),
n AS (SELECT path, v, ROW_NUMBER() OVER (PARTITION BY path ORDER BY v) AS pos, COUNT(*) OVER (PARTITION BY path) AS cnt FROM m)
SELECT path, cnt AS messages, MIN(v) AS min_ms, AVG(v) AS mean_ms,
       MAX(v) FILTER (WHERE pos = CAST(ceil(cnt * 50 / 100.0) AS BIGINT)) AS p50_ms,
       MAX(v) FILTER (WHERE pos = CAST(ceil(cnt * 95 / 100.0) AS BIGINT)) AS p95_ms, MAX(v) AS max_ms
FROM n GROUP BY path, cnt
