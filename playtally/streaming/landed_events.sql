-- Every flat event that has a time, enriched with the exported catalogue.
-- uses: flat_events, stored_items
SELECT
    log_partition, log_offset, event_ts::DATE AS event_date, e.id, content_id, user_id, event_type, event_ts, device,
    round((e.duration_ms / 1000)::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS engagement_seconds,
    round((e.duration_ms / 1000 / nullif(c.length_seconds, 0))::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE
        AS engagement_pct,
    c.content_type, c.length_seconds
FROM flat_events AS e LEFT JOIN stored_items AS c ON e.content_id = c.id
WHERE event_ts IS NOT NULL
