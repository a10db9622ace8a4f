-- Items per type that were published later than a minute before the export.
-- uses: stored_items
SELECT content_type, count(*) AS inserted_now
FROM stored_items
WHERE publish_ts > TIMESTAMP '2025-03-29 23:59:00'
GROUP BY content_type
