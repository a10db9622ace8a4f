-- Scores and posts when the store refuses ids ending in e or f and the receiver fails one device.
-- uses: accepted_records
SELECT
    content_id, count(*) AS messages,
    nullif(count(*) FILTER (is_stored), 0)::DOUBLE AS total,
    count(*) FILTER (is_stored) AS posts_tried,
    count(*) FILTER (is_stored AND device = 'tv-os') AS posts_failed
FROM (SELECT *, right(content_id, 1) NOT IN ('e', 'f') AS is_stored FROM accepted_records)
GROUP BY content_id
