-- The stored events with their item's type and length, and their play time.
-- uses: stored_events, stored_items
SELECT e.*, c.content_type, c.length_seconds,
    CASE WHEN event_type = 'play' AND duration_ms > 0 THEN duration_ms ELSE 0 END AS played_ms
FROM stored_events AS e LEFT JOIN stored_items AS c ON e.content_id = c.id
