WITH objects AS (
  SELECT path, CASE WHEN json_type(line, '$.event_id') IS NULL THEN '' WHEN json_type(line, '$.event_id') = 'VARCHAR' THEN json_extract_string(line, '$.event_id') ELSE CAST(json_extract(line, '$.event_id') AS VARCHAR) END AS event_id
  FROM batch_lines
  WHERE regexp_matches(line, '[^\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND json_valid(line) AND json_type(line) = 'OBJECT')
SELECT path, event_id, COUNT(*) AS occurrences FROM objects GROUP BY path, event_id HAVING COUNT(*) >= 2
