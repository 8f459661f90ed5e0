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
  FROM e)
SELECT request_id, received_at, message_id, data_bytes, envelope_error FROM env
