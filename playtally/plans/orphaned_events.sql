-- Events on an item that the catalogue lacks, with the cause.
-- uses: stored_events, stored_items, last_item_changes
SELECT
    e.id, e.content_id, e.event_ts,
    CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'd' THEN 'deleted' ELSE 'not_exported' END AS cause
FROM stored_events AS e LEFT JOIN last_item_changes AS c ON e.content_id = c.id
WHERE e.content_id IS NOT NULL AND e.content_id NOT IN (SELECT id FROM stored_items)
