-- The events whose item's last change gives it another type or length than the export has.
-- uses: stored_events, stored_items, last_item_changes
SELECT
    e.id, e.content_id,
    exported.content_type AS old_content_type,
    CASE WHEN op <> 'd' THEN changed.content_type END AS new_content_type,
    exported.length_seconds AS old_length_seconds,
    CASE WHEN op <> 'd' THEN changed.length_seconds END AS new_length_seconds,
    round((duration_ms / 1000 / nullif(old_length_seconds, 0))::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS old_pct,
    round((duration_ms / 1000 / nullif(new_length_seconds, 0))::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS new_pct
FROM stored_events AS e
JOIN last_item_changes AS changed ON e.content_id = changed.id
LEFT JOIN stored_items AS exported ON e.content_id = exported.id
WHERE old_content_type IS DISTINCT FROM new_content_type OR old_length_seconds IS DISTINCT FROM new_length_seconds
