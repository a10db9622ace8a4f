-- The columns of the enriched table, and how many rows fill each.
-- uses: enriched_events
SELECT
    unnest(range(1, 11))::INTEGER AS ordinal,
    unnest(['id', 'content_id', 'user_id', 'event_type', 'event_ts', 'device',
            'engagement_seconds', 'engagement_pct', 'content_type', 'length_seconds']) AS column_name,
    unnest(['bigint', 'string', 'string', 'string', 'timestamp', 'string',
            'double', 'double', 'string', 'int']) AS data_type,
    column_name = 'id' AS is_key,
    table_rows,
    unnest(filled) AS filled_rows
FROM (
    SELECT count(*) AS table_rows,
        [count(id), count(content_id), count(user_id), count(event_type), count(event_ts), count(device),
         count(engagement_seconds), count(engagement_pct), count(content_type), count(length_seconds)] AS filled
    FROM enriched_events
)
