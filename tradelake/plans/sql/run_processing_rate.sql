WITH runs AS (SELECT path, 'loadtest-' || CAST(expected_size AS VARCHAR) || '-' || run_stamp || '-' AS prefix FROM load_runs),
logs AS (SELECT DISTINCT * FROM worker_logs WHERE service = 'trade-push-worker' AND status = 'ok'),
m AS (SELECT r.path, to_timestamp(floor(epoch_us(l.timestamp_utc) / 60000000) * 60) AT TIME ZONE 'UTC' AS period_start
      FROM runs r JOIN logs l ON starts_with(l.event_id, r.prefix)),
c AS (SELECT path, period_start, COUNT(*) AS processed FROM m GROUP BY 1, 2),
g AS (SELECT path, unnest(generate_series(MIN(period_start), MAX(period_start), INTERVAL 60 SECOND)) AS period_start
      FROM c GROUP BY path)
SELECT g.path, g.period_start, CAST(COALESCE(c.processed, 0) AS BIGINT) AS processed
FROM g LEFT JOIN c USING (path, period_start)
