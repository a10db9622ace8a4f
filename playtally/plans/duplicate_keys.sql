-- Key values that occur more than once.
-- uses: stored_items, content_lines, flat_events
WITH items AS (
    SELECT id, slug FROM stored_items UNION ALL SELECT id, slug FROM content_lines
), entries AS (
    SELECT 'content_id' AS key_name, lower(id) AS key_value FROM items
    UNION ALL SELECT 'content_slug', slug FROM items
    UNION ALL SELECT 'event_id', id::VARCHAR FROM flat_events
)
SELECT key_name, key_value, count(*) AS n FROM entries WHERE key_value IS NOT NULL GROUP BY ALL HAVING n > 1
