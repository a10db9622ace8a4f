-- Every stored event, enriched with the current catalogue. Rounding goes through the decimal text.
-- uses: stored_events, stored_items
SELECT
    e.id, e.content_id, e.user_id, e.event_type, date_trunc('millisecond', e.event_ts) AS event_ts, e.device,
    round((e.duration_ms / 1000)::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS engagement_seconds,
    round((e.duration_ms / 1000 / nullif(c.length_seconds, 0))::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE
        AS engagement_pct,
    c.content_type, c.length_seconds
FROM stored_events AS e LEFT JOIN stored_items AS c ON e.content_id = c.id
