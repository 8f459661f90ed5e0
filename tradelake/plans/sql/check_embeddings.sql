SELECT e.id, e.event_id,
       s.event_id IS NULL AS orphan,
       e.content IS NULL AS null_content,
       COALESCE(len(e.embedding) <> 384, FALSE) AS wrong_dimension,
       CAST(len(e.embedding) AS INTEGER) AS dimension
FROM event_embeddings e
LEFT JOIN (SELECT DISTINCT event_id FROM stored_events) s ON s.event_id = e.event_id
WHERE s.event_id IS NULL OR e.content IS NULL OR COALESCE(len(e.embedding) <> 384, FALSE)
