-- The posted body of every accepted message. Ids that end in 00 or 01 get no answer.
-- uses: accepted_records
SELECT
    log_partition, log_offset, id, content_id, event_type, event_ts, engagement_seconds, device,
    'fanout' AS source, CASE WHEN abs(id % 100) < 2 THEN 'failed' ELSE 'sent' END AS outcome
FROM accepted_records
