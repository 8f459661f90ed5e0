WITH t_m AS (
  SELECT topic, "partition", "offset", received_at AT TIME ZONE 'UTC' AS received_at, TRY(decode(value)) AS txt
  FROM trade_messages),
t_o0 AS (
  SELECT *, CASE WHEN COALESCE(json_valid(txt), FALSE) THEN txt END AS jtxt FROM t_m),
t_o AS (
  SELECT topic, "partition", "offset", received_at, COALESCE(json_type(jtxt) = 'OBJECT', FALSE) AS is_obj,
         CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS txt
  FROM t_o0),
t_f AS (
  SELECT topic, "partition", "offset", received_at, is_obj,
    json_type(txt, '$.schema_version') AS k_schema_version, json_extract_string(txt, '$.schema_version') AS s_schema_version,
    json_type(txt, '$.event_id') AS k_event_id, json_extract_string(txt, '$.event_id') AS s_event_id,
    json_type(txt, '$.symbol') AS k_symbol, json_extract_string(txt, '$.symbol') AS s_symbol,
    json_type(txt, '$.event_type') AS k_event_type, json_extract_string(txt, '$.event_type') AS s_event_type,
    json_type(txt, '$.price') AS k_price, json_extract_string(txt, '$.price') AS s_price,
    json_type(txt, '$.quantity') AS k_quantity, json_extract_string(txt, '$.quantity') AS s_quantity,
    json_type(txt, '$.event_timestamp') AS k_event_timestamp, json_extract_string(txt, '$.event_timestamp') AS s_event_timestamp
  FROM t_o),
t_r AS (
  SELECT *,
    CASE WHEN k_price IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') AND regexp_matches(s_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND NOT starts_with(ltrim(s_price), '-') AND regexp_matches(s_price, '^\s*\+?0*\.?0*[1-9]') THEN trim(s_price) END AS p_txt,
    CASE WHEN k_quantity IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') AND regexp_matches(s_quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND NOT starts_with(ltrim(s_quantity), '-') AND regexp_matches(s_quantity, '^\s*\+?0*\.?0*[1-9]') THEN trim(s_quantity) END AS q_txt,
    CASE WHEN k_event_timestamp = 'VARCHAR' AND regexp_matches(s_event_timestamp, '^\d+$') THEN CASE WHEN TRY_CAST(s_event_timestamp AS BIGINT) NOT BETWEEN -253402300799999 AND 253402300799999 THEN NULL WHEN TRY_CAST(s_event_timestamp AS BIGINT) > 20000000000 OR TRY_CAST(s_event_timestamp AS BIGINT) < -20000000000 THEN make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000) ELSE make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000000) END WHEN k_event_timestamp = 'VARCHAR' AND regexp_matches(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$') THEN TRY_CAST(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 1) || 'T' || COALESCE(NULLIF(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 2), ''), '00:00') || COALESCE(NULLIF(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 3), ''), ':00') || COALESCE(NULLIF(upper(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 4)), ''), 'Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' WHEN k_event_timestamp IN ('UBIGINT', 'BIGINT') THEN CASE WHEN TRY_CAST(s_event_timestamp AS BIGINT) NOT BETWEEN -253402300799999 AND 253402300799999 THEN NULL WHEN TRY_CAST(s_event_timestamp AS BIGINT) > 20000000000 OR TRY_CAST(s_event_timestamp AS BIGINT) < -20000000000 THEN make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000) ELSE make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000000) END END AS ts
  FROM t_f),
t_c AS (
  SELECT *,
    (k_schema_version IS NULL OR (k_schema_version = 'VARCHAR' AND s_schema_version = '1.0'))
    AND (k_event_type IS NULL OR (k_event_type = 'VARCHAR' AND s_event_type = 'trade'))
    AND COALESCE(k_event_id = 'VARCHAR' AND length(s_event_id) >= 1, FALSE)
    AND COALESCE(k_symbol = 'VARCHAR' AND length(s_symbol) >= 1, FALSE)
    AND p_txt IS NOT NULL AND q_txt IS NOT NULL
    AND ts IS NOT NULL AND year(ts) BETWEEN 1 AND 9999 AS rules_ok,
    TRY_CAST(p_txt AS DECIMAL(18,8)) AS p_dec,
    TRY_CAST(q_txt AS DECIMAL(18,8)) AS q_dec
  FROM t_r),
t_v AS (
  SELECT topic, "partition", "offset", received_at,
    CASE WHEN NOT is_obj THEN 'decode' WHEN NOT rules_ok THEN 'contract'
         WHEN p_dec IS NULL OR q_dec IS NULL THEN 'storage' END AS stage,
    CASE WHEN is_obj AND rules_ok THEN s_event_id END AS event_id,
    CASE WHEN is_obj AND rules_ok THEN s_symbol END AS symbol,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN p_dec END AS price,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN q_dec END AS quantity,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN ts END AS event_timestamp
  FROM t_c),
p_b0 AS (
  SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, body,
         CASE WHEN COALESCE(json_valid(body), FALSE) THEN body END AS jbody
  FROM push_requests),
p_b1 AS (
  SELECT *, json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.message') = 'OBJECT' AS has_message,
         json_type(jbody, '$.message.data') AS data_kind,
         json_extract_string(jbody, '$.message.data') AS data_text,
         CASE WHEN json_type(jbody, '$.message.messageId') = 'VARCHAR'
              THEN json_extract_string(jbody, '$.message.messageId') END AS message_id
  FROM p_b0),
p_e AS (
  SELECT request_id, received_at, message_id, data_text,
    CASE WHEN jbody IS NULL THEN 'invalid_json'
         WHEN NOT COALESCE(has_message, FALSE) THEN 'missing_message'
         WHEN data_kind IS NULL OR data_kind = 'NULL' THEN 'missing_data'
         WHEN data_kind <> 'VARCHAR' OR NOT regexp_matches(data_text, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$') THEN 'invalid_base64' END AS envelope_error
  FROM p_b1),
p_env AS (
  SELECT request_id, received_at, message_id, envelope_error,
         CASE WHEN envelope_error IS NULL THEN from_base64(data_text) END AS data_bytes
  FROM p_e),
p_m AS (
  SELECT CAST(NULL AS VARCHAR) AS topic, CAST(NULL AS INTEGER) AS "partition", request_id AS "offset", received_at,
         TRY(decode(data_bytes)) AS txt
  FROM p_env),
p_o0 AS (
  SELECT *, CASE WHEN COALESCE(json_valid(txt), FALSE) THEN txt END AS jtxt FROM p_m),
p_o AS (
  SELECT topic, "partition", "offset", received_at, COALESCE(json_type(jtxt) = 'OBJECT', FALSE) AS is_obj,
         CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS txt
  FROM p_o0),
p_f AS (
  SELECT topic, "partition", "offset", received_at, is_obj,
    json_type(txt, '$.schema_version') AS k_schema_version, json_extract_string(txt, '$.schema_version') AS s_schema_version,
    json_type(txt, '$.event_id') AS k_event_id, json_extract_string(txt, '$.event_id') AS s_event_id,
    json_type(txt, '$.symbol') AS k_symbol, json_extract_string(txt, '$.symbol') AS s_symbol,
    json_type(txt, '$.event_type') AS k_event_type, json_extract_string(txt, '$.event_type') AS s_event_type,
    json_type(txt, '$.price') AS k_price, json_extract_string(txt, '$.price') AS s_price,
    json_type(txt, '$.quantity') AS k_quantity, json_extract_string(txt, '$.quantity') AS s_quantity,
    json_type(txt, '$.event_timestamp') AS k_event_timestamp, json_extract_string(txt, '$.event_timestamp') AS s_event_timestamp
  FROM p_o),
p_r AS (
  SELECT *,
    CASE WHEN k_price IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') AND regexp_matches(s_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND NOT starts_with(ltrim(s_price), '-') AND regexp_matches(s_price, '^\s*\+?0*\.?0*[1-9]') THEN trim(s_price) END AS p_txt,
    CASE WHEN k_quantity IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') AND regexp_matches(s_quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND NOT starts_with(ltrim(s_quantity), '-') AND regexp_matches(s_quantity, '^\s*\+?0*\.?0*[1-9]') THEN trim(s_quantity) END AS q_txt,
    CASE WHEN k_event_timestamp = 'VARCHAR' AND regexp_matches(s_event_timestamp, '^\d+$') THEN CASE WHEN TRY_CAST(s_event_timestamp AS BIGINT) NOT BETWEEN -253402300799999 AND 253402300799999 THEN NULL WHEN TRY_CAST(s_event_timestamp AS BIGINT) > 20000000000 OR TRY_CAST(s_event_timestamp AS BIGINT) < -20000000000 THEN make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000) ELSE make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000000) END WHEN k_event_timestamp = 'VARCHAR' AND regexp_matches(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$') THEN TRY_CAST(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 1) || 'T' || COALESCE(NULLIF(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 2), ''), '00:00') || COALESCE(NULLIF(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 3), ''), ':00') || COALESCE(NULLIF(upper(regexp_extract(s_event_timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?([Zz]|[+-]\d{2}:?\d{2})?)?$', 4)), ''), 'Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' WHEN k_event_timestamp IN ('UBIGINT', 'BIGINT') THEN CASE WHEN TRY_CAST(s_event_timestamp AS BIGINT) NOT BETWEEN -253402300799999 AND 253402300799999 THEN NULL WHEN TRY_CAST(s_event_timestamp AS BIGINT) > 20000000000 OR TRY_CAST(s_event_timestamp AS BIGINT) < -20000000000 THEN make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000) ELSE make_timestamp(TRY_CAST(s_event_timestamp AS BIGINT) * 1000000) END END AS ts
  FROM p_f),
p_c AS (
  SELECT *,
    (k_schema_version IS NULL OR (k_schema_version = 'VARCHAR' AND s_schema_version = '1.0'))
    AND (k_event_type IS NULL OR (k_event_type = 'VARCHAR' AND s_event_type = 'trade'))
    AND COALESCE(k_event_id = 'VARCHAR' AND length(s_event_id) >= 1, FALSE)
    AND COALESCE(k_symbol = 'VARCHAR' AND length(s_symbol) >= 1, FALSE)
    AND p_txt IS NOT NULL AND q_txt IS NOT NULL
    AND ts IS NOT NULL AND year(ts) BETWEEN 1 AND 9999 AS rules_ok,
    TRY_CAST(p_txt AS DECIMAL(18,8)) AS p_dec,
    TRY_CAST(q_txt AS DECIMAL(18,8)) AS q_dec
  FROM p_r),
p_v AS (
  SELECT topic, "partition", "offset", received_at,
    CASE WHEN NOT is_obj THEN 'decode' WHEN NOT rules_ok THEN 'contract'
         WHEN p_dec IS NULL OR q_dec IS NULL THEN 'storage' END AS stage,
    CASE WHEN is_obj AND rules_ok THEN s_event_id END AS event_id,
    CASE WHEN is_obj AND rules_ok THEN s_symbol END AS symbol,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN p_dec END AS price,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN q_dec END AS quantity,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN ts END AS event_timestamp
  FROM p_c),
trade_rows AS (
  SELECT DISTINCT ON (topic, "partition", "offset") 'trade_messages' AS source, received_at,
         CASE WHEN NOT t_c.is_obj THEN 'decode' WHEN NOT t_c.rules_ok THEN 'contract' WHEN t_c.p_dec IS NULL OR t_c.q_dec IS NULL THEN 'storage' END AS stage, list_filter([
      CASE WHEN NOT (t_c.k_schema_version IS NULL OR (t_c.k_schema_version = 'VARCHAR' AND t_c.s_schema_version = '1.0')) THEN 'schema_version' END,
      CASE WHEN NOT COALESCE(t_c.k_event_id = 'VARCHAR' AND length(t_c.s_event_id) >= 1, FALSE) THEN 'event_id' END,
      CASE WHEN NOT COALESCE(t_c.k_symbol = 'VARCHAR' AND length(t_c.s_symbol) >= 1, FALSE) THEN 'symbol' END,
      CASE WHEN NOT (t_c.k_event_type IS NULL OR (t_c.k_event_type = 'VARCHAR' AND t_c.s_event_type = 'trade')) THEN 'event_type' END,
      CASE WHEN t_c.p_txt IS NULL THEN 'price' END,
      CASE WHEN t_c.q_txt IS NULL THEN 'quantity' END,
      CASE WHEN t_c.ts IS NULL OR year(t_c.ts) NOT BETWEEN 1 AND 9999 THEN 'event_timestamp' END], lambda x: x IS NOT NULL) AS contract_rules
  FROM t_c),
push_rows AS (
  SELECT 'push_requests' AS source, p_env.received_at,
         CASE WHEN p_env.envelope_error IS NOT NULL THEN 'envelope' ELSE CASE WHEN NOT p_c.is_obj THEN 'decode' WHEN NOT p_c.rules_ok THEN 'contract' WHEN p_c.p_dec IS NULL OR p_c.q_dec IS NULL THEN 'storage' END END AS stage,
         list_filter([
      CASE WHEN NOT (p_c.k_schema_version IS NULL OR (p_c.k_schema_version = 'VARCHAR' AND p_c.s_schema_version = '1.0')) THEN 'schema_version' END,
      CASE WHEN NOT COALESCE(p_c.k_event_id = 'VARCHAR' AND length(p_c.s_event_id) >= 1, FALSE) THEN 'event_id' END,
      CASE WHEN NOT COALESCE(p_c.k_symbol = 'VARCHAR' AND length(p_c.s_symbol) >= 1, FALSE) THEN 'symbol' END,
      CASE WHEN NOT (p_c.k_event_type IS NULL OR (p_c.k_event_type = 'VARCHAR' AND p_c.s_event_type = 'trade')) THEN 'event_type' END,
      CASE WHEN p_c.p_txt IS NULL THEN 'price' END,
      CASE WHEN p_c.q_txt IS NULL THEN 'quantity' END,
      CASE WHEN p_c.ts IS NULL OR year(p_c.ts) NOT BETWEEN 1 AND 9999 THEN 'event_timestamp' END], lambda x: x IS NOT NULL) AS contract_rules, p_env.envelope_error
  FROM p_env JOIN p_c ON p_c."offset" = p_env.request_id),
rejected AS (
  SELECT source, received_at, stage, CASE WHEN stage = 'contract' THEN contract_rules ELSE [stage] END AS rules
  FROM trade_rows WHERE stage IS NOT NULL
  UNION ALL
  SELECT source, received_at, stage,
         CASE WHEN stage = 'envelope' THEN [envelope_error] WHEN stage = 'contract' THEN contract_rules ELSE [stage] END
  FROM push_rows WHERE stage IS NOT NULL)
SELECT CAST(received_at AS DATE) AS day, source, stage, rule, COUNT(*) AS rejected
FROM (SELECT *, unnest(rules) AS rule FROM rejected)
GROUP BY 1, 2, 3, 4
