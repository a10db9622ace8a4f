-- The members and JSON kinds of each shape's records.
-- uses: mixed_messages
SELECT
    shape, member.key AS field_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_kind,
    count(*) AS messages, min(log_ts) AS first_seen, max(log_ts) AS last_seen,
    member.key IN ('id', 'content_id', 'user_id', 'event_type', 'event_ts', 'duration_ms', 'device', 'raw_payload')
        AS expected
FROM mixed_messages, json_each(record) AS member
WHERE shape IS NOT NULL
GROUP BY ALL
