-- Every stored event, enriched with the catalogue version of its own time.
-- uses: stored_events, published_versions
SELECT
    e.id, e.content_id, e.user_id, e.event_type, strftime(e.event_ts, '%Y-%m-%d %H:%M:%S.%g') AS event_ts, e.device,
    round((e.duration_ms / 1000)::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS engagement_seconds,
    round((e.duration_ms / 1000 / nullif(c.length_seconds, 0))::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE
        AS engagement_pct,
    c.content_type, c.length_seconds
FROM stored_events AS e
ASOF LEFT JOIN published_versions AS c
    ON e.content_id = c.id AND date_trunc('millisecond', e.event_ts) >= c.version_ts
