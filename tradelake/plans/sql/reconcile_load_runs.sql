WITH runs AS (SELECT *, 'loadtest-' || CAST(expected_size AS VARCHAR) || '-' || run_stamp || '-' AS prefix FROM load_runs),
logs AS (SELECT DISTINCT * FROM worker_logs WHERE service = 'trade-push-worker'),
ok AS (SELECT r.path, COUNT(*) AS ok_logs, COUNT(DISTINCT l.event_id) AS ok_ids
       FROM runs r JOIN logs l ON l.status = 'ok' AND starts_with(l.event_id, r.prefix) GROUP BY r.path),
er AS (SELECT r.path, COUNT(*) AS error_logs
       FROM runs r JOIN logs l ON l.status = 'error' AND starts_with(l.event_id, r.prefix) GROUP BY r.path),
un AS (SELECT r.path, COUNT(*) AS unattributed_errors
       FROM runs r JOIN logs l ON l.status = 'error' AND l.event_id IS NULL
        AND l.timestamp_utc >= r.started_at AND l.timestamp_utc < r.started_at + INTERVAL 2 HOUR GROUP BY r.path),
st AS (SELECT r.path, COUNT(*) AS stored_rows FROM runs r JOIN stored_events s ON starts_with(s.event_id, r.prefix) GROUP BY r.path)
SELECT r.path, r.expected_size, r.published_count,
       CAST(COALESCE(ok.ok_logs, 0) AS BIGINT) AS ok_logs, CAST(COALESCE(ok.ok_ids, 0) AS BIGINT) AS ok_ids,
       CAST(COALESCE(er.error_logs, 0) AS BIGINT) AS error_logs,
       CAST(COALESCE(un.unattributed_errors, 0) AS BIGINT) AS unattributed_errors,
       CAST(COALESCE(st.stored_rows, 0) AS BIGINT) AS stored_rows,
       CASE WHEN r.published_count IS NULL THEN 'not_published'
            WHEN r.published_count = r.expected_size AND r.published_count = COALESCE(ok.ok_logs, 0)
             AND r.published_count = COALESCE(ok.ok_ids, 0) AND r.published_count = COALESCE(st.stored_rows, 0)
             AND COALESCE(er.error_logs, 0) = 0 THEN 'pass' ELSE 'fail' END AS verdict
FROM runs r LEFT JOIN ok USING (path) LEFT JOIN er USING (path) LEFT JOIN un USING (path) LEFT JOIN st USING (path)
