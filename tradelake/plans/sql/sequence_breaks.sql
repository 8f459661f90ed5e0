WITH runs AS (SELECT path, 'loadtest-' || CAST(expected_size AS VARCHAR) || '-' || run_stamp || '-' AS prefix FROM load_runs),
numbered AS (
  SELECT b.path, b.line, r.prefix, ROW_NUMBER() OVER (PARTITION BY b.path ORDER BY b.line_no) AS seq
  FROM batch_lines b JOIN runs r ON r.path = b.path
  WHERE regexp_matches(line, '[^\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
objects AS (
  SELECT path, seq, prefix || printf('%05d', seq) AS expected_id, CASE WHEN json_type(line, '$.event_id') IS NULL THEN '' WHEN json_type(line, '$.event_id') = 'VARCHAR' THEN json_extract_string(line, '$.event_id') ELSE CAST(json_extract(line, '$.event_id') AS VARCHAR) END AS found_id
  FROM numbered WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT path, seq, expected_id, found_id FROM objects WHERE found_id <> expected_id
