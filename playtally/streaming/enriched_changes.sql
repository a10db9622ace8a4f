-- Every captured event change, enriched with its item as it stood when the change was logged.
-- uses: event_changes, item_changes
WITH versions AS (
    SELECT id, log_ts,
        CASE WHEN op <> 'd' THEN content_type END AS content_type,
        CASE WHEN op <> 'd' THEN length_seconds END AS length_seconds
    FROM item_changes
    QUALIFY row_number() OVER (PARTITION BY id, log_ts ORDER BY log_partition DESC, log_offset DESC) = 1
)
SELECT
    e.log_ts, e.log_partition, e.log_offset, e.op,
    e.id, e.content_id, e.user_id, e.event_type, e.event_ts, e.device,
    round((e.duration_ms / 1000)::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS engagement_seconds,
    round((e.duration_ms / 1000 / nullif(c.length_seconds, 0))::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE
        AS engagement_pct,
    c.content_type, c.length_seconds
FROM event_changes AS e ASOF LEFT JOIN versions AS c ON e.content_id = c.id AND e.log_ts >= c.log_ts
