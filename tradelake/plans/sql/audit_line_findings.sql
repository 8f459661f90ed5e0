WITH runs AS (
  SELECT path, 'loadtest-' || CAST(expected_size AS VARCHAR) || '-' || run_stamp || '-' AS prefix FROM load_runs),
numbered AS (
  SELECT b.path, b.line_no, b.line, ROW_NUMBER() OVER (PARTITION BY b.path ORDER BY b.line_no) AS seq
  FROM batch_lines b JOIN runs r ON r.path = b.path
  WHERE regexp_matches(b.line, '[^\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
m AS (
  SELECT path AS topic, line_no AS "partition", seq AS "offset", CAST(NULL AS TIMESTAMP) AS received_at, line AS txt
  FROM numbered),
o0 AS (
  SELECT *, CASE WHEN COALESCE(json_valid(txt), FALSE) THEN txt END AS jtxt FROM m),
o AS (
  SELECT topic, "partition", "offset", received_at, jtxt IS NOT NULL AS is_json,
         COALESCE(json_type(jtxt) = 'OBJECT', FALSE) AS is_obj,
         CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS txt
  FROM o0),
f AS (
  SELECT topic, "partition", "offset", received_at, is_json, is_obj, txt,
    json_type(txt, '$.schema_version') AS k_schema_version, json_extract_string(txt, '$.schema_version') AS s_schema_version,
    json_type(txt, '$.event_id') AS k_event_id, json_extract_string(txt, '$.event_id') AS s_event_id,
    json_type(txt, '$.symbol') AS k_symbol, json_extract_string(txt, '$.symbol') AS s_symbol,
    json_type(txt, '$.event_type') AS k_event_type, json_extract_string(txt, '$.event_type') AS s_event_type,
    json_type(txt, '$.price') AS k_price, json_extract_string(txt, '$.price') AS s_price,
    json_type(txt, '$.quantity') AS k_quantity, json_extract_string(txt, '$.quantity') AS s_quantity,
    json_type(txt, '$.event_timestamp') AS k_event_timestamp, json_extract_string(txt, '$.event_timestamp') AS s_event_timestamp
  FROM o),
r AS (
  SELECT *,
    CASE WHEN k_price IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') AND regexp_matches(s_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND NOT starts_with(ltrim(s_price), '-') AND regexp_matches(s_price, '^\s*\+?0*\.?0*[1-9]') THEN trim(s_price) END AS p_txt,
    CASE WHEN k_quantity IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') AND regexp_matches(s_quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND NOT starts_with(ltrim(s_quantity), '-') AND regexp_matches(s_quantity, '^\s*\+?0*\.?0*[1-9]') THEN trim(s_quantity) END AS q_txt,
    CASE WHEN k_event_timestamp = 'VARCHAR' AND regexp_matches(s_event_timestamp, '^\d+$') THEN CASE WHEN TRY_CAST(s_event_timestamp AS BIGINT) NOT BETWEEN -253402300799999 AND 253402300799999 THEN NULL WHEN TRY_CAST(s_event_timestamp AS BIGINT) > 20000000000 OR TRY_CAST(s_event_timestamp AS BIGINT) < -20000000000 THEN make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000) ELSE make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000000) END WHEN k_event_timestamp = 'VARCHAR' AND regexp_matches(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$') THEN TRY_CAST(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 1) || 'T' || COALESCE(NULLIF(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 2), ''), '00:00') || COALESCE(NULLIF(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 3), ''), ':00') || COALESCE(NULLIF(upper(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 4)), ''), 'Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' WHEN k_event_timestamp IN ('UBIGINT', 'BIGINT') THEN CASE WHEN TRY_CAST(s_event_timestamp AS BIGINT) NOT BETWEEN -253402300799999 AND 253402300799999 THEN NULL WHEN TRY_CAST(s_event_timestamp AS BIGINT) > 20000000000 OR TRY_CAST(s_event_timestamp AS BIGINT) < -20000000000 THEN make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000) ELSE make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000000) END END AS ts
  FROM f),
c AS (
  SELECT *,
    (k_schema_version IS NULL OR (k_schema_version = 'VARCHAR' AND s_schema_version = '1.0'))
    AND (k_event_type IS NULL OR (k_event_type = 'VARCHAR' AND s_event_type = 'trade'))
    AND COALESCE(k_event_id = 'VARCHAR' AND length(s_event_id) >= 1, FALSE)
    AND COALESCE(k_symbol = 'VARCHAR' AND length(s_symbol) >= 1, FALSE)
    AND p_txt IS NOT NULL AND q_txt IS NOT NULL
    AND ts IS NOT NULL AND year(ts) BETWEEN 1 AND 9999 AS rules_ok,
    TRY_CAST(p_txt AS DECIMAL(18,8)) AS p_dec,
    TRY_CAST(q_txt AS DECIMAL(18,8)) AS q_dec
  FROM r),
lines AS (
  SELECT c.topic AS path, c."offset" AS seq, c."partition" AS line_no, c.is_json, c.is_obj, c.rules_ok,
         k_schema_version, s_schema_version, k_event_type, s_event_type, k_symbol, s_symbol,
         k_event_timestamp, s_event_timestamp,
         CASE WHEN k_event_id IS NULL THEN '' WHEN k_event_id = 'VARCHAR' THEN s_event_id
              ELSE CAST(json_extract(txt, '$.event_id') AS VARCHAR) END AS found_id,
         runs.prefix
  FROM c JOIN runs ON runs.path = c.topic),
findings AS (
  SELECT path, seq, line_no, 'invalid_json' AS rule FROM lines WHERE NOT is_json
  UNION ALL SELECT path, seq, line_no, 'not_object' FROM lines WHERE is_json AND NOT is_obj
  UNION ALL SELECT path, seq, line_no, 'sequence' FROM lines
    WHERE is_obj AND found_id <> prefix || printf('%05d', seq)
  UNION ALL SELECT path, seq, line_no, 'version' FROM lines
    WHERE is_obj AND NOT COALESCE(k_schema_version = 'VARCHAR' AND s_schema_version = '1.0', FALSE)
  UNION ALL SELECT path, seq, line_no, 'type' FROM lines
    WHERE is_obj AND NOT COALESCE(k_event_type = 'VARCHAR' AND s_event_type = 'trade', FALSE)
  UNION ALL SELECT path, seq, line_no, 'symbol' FROM lines
    WHERE is_obj AND NOT COALESCE(k_symbol = 'VARCHAR' AND s_symbol IN ('GJBUUSDC', 'SEERFEUR', 'LQUKUSDT'), FALSE)
  UNION ALL SELECT path, seq, line_no, 'timestamp_missing' FROM lines
    WHERE is_obj AND (k_event_timestamp IS NULL OR k_event_timestamp = 'NULL'
      OR (k_event_timestamp = 'VARCHAR' AND s_event_timestamp = '')
      OR (k_event_timestamp IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND TRY_CAST(s_event_timestamp AS DOUBLE) = 0)
      OR (k_event_timestamp = 'BOOLEAN' AND s_event_timestamp = 'false'))
  UNION ALL SELECT path, seq, line_no, 'contract' FROM lines WHERE is_obj AND NOT rules_ok)
SELECT path, seq, line_no, rule FROM findings
