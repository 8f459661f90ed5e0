WITH b0 AS (
  SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, body,
         CASE WHEN COALESCE(json_valid(body), FALSE) THEN body END AS jbody
  FROM push_requests),
b1 AS (
  SELECT *, json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.message') = 'OBJECT' AS has_message,
         json_type(jbody, '$.message.data') AS data_kind,
         json_extract_string(jbody, '$.message.data') AS data_text,
         CASE WHEN json_type(jbody, '$.message.messageId') = 'VARCHAR'
              THEN json_extract_string(jbody, '$.message.messageId') END AS message_id
  FROM b0),
e AS (
  SELECT request_id, received_at, message_id, data_text,
    CASE WHEN jbody IS NULL THEN 'invalid_json'
         WHEN NOT COALESCE(has_message, FALSE) THEN 'missing_message'
         WHEN data_kind IS NULL OR data_kind = 'NULL' THEN 'missing_data'
         WHEN data_kind <> 'VARCHAR' OR NOT regexp_matches(data_text, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$') THEN 'invalid_base64' END AS envelope_error
  FROM b1),
env AS (
  SELECT request_id, received_at, message_id, envelope_error,
         CASE WHEN envelope_error IS NULL THEN from_base64(data_text) END AS data_bytes
  FROM e),
m AS (
  SELECT CAST(NULL AS VARCHAR) AS topic, CAST(NULL AS INTEGER) AS "partition", request_id AS "offset", received_at,
         TRY(decode(data_bytes)) AS txt
  FROM env),
o0 AS (
  SELECT *, CASE WHEN COALESCE(json_valid(txt), FALSE) THEN txt END AS jtxt FROM m),
o AS (
  SELECT topic, "partition", "offset", received_at, COALESCE(json_type(jtxt) = 'OBJECT', FALSE) AS is_obj,
         CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS txt
  FROM o0),
f AS (
  SELECT topic, "partition", "offset", received_at, is_obj,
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
v AS (
  SELECT topic, "partition", "offset", received_at,
    CASE WHEN NOT is_obj THEN 'decode' WHEN NOT rules_ok THEN 'contract'
         WHEN p_dec IS NULL OR q_dec IS NULL THEN 'storage' END AS stage,
    CASE WHEN is_obj AND rules_ok THEN s_event_id END AS event_id,
    CASE WHEN is_obj AND rules_ok THEN s_symbol END AS symbol,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN p_dec END AS price,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN q_dec END AS quantity,
    CASE WHEN is_obj AND rules_ok AND p_dec IS NOT NULL AND q_dec IS NOT NULL THEN ts END AS event_timestamp
  FROM c)
SELECT env.request_id,
       CASE WHEN env.envelope_error IS NULL AND v.stage IS NULL THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN env.envelope_error IS NOT NULL THEN 'envelope' ELSE v.stage END AS stage,
       CAST(CASE WHEN env.envelope_error IS NOT NULL THEN 400 WHEN v.stage IS NULL THEN 200 ELSE 500 END AS INTEGER)
         AS response_code,
       CASE WHEN env.envelope_error IS NULL THEN v.event_id END AS event_id
FROM env JOIN v ON v."offset" = env.request_id
