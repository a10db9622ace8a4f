-- The catalogue after both load files, with each item's events. An event that only lacked its item now loads.
-- uses: content_load, event_load, stored_items, stored_events
WITH items AS (
    SELECT id, slug, title, content_type, length_seconds, publish_ts, false AS is_new FROM stored_items
    UNION ALL
    SELECT id, slug, title, content_type, length_seconds, publish_ts, true FROM content_load WHERE outcome = 'inserted'
), all_events AS (
    SELECT content_id, false AS is_new FROM stored_events
    UNION ALL
    SELECT lower(content_id), true FROM event_load WHERE outcome IN ('inserted', 'unknown_content')
)
SELECT items.*, count(content_id) AS events, count(*) FILTER (all_events.is_new) AS new_events
FROM items LEFT JOIN all_events ON content_id = id
GROUP BY ALL
