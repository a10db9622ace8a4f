-- The exported items and the starter items whose slug is free, with their event counts.
-- uses: stored_events, stored_items
SELECT slug, title, content_type, length_seconds, publish_ts, count(e.id) AS events
FROM stored_items AS c LEFT JOIN stored_events AS e ON e.content_id = c.id
GROUP BY ALL
UNION ALL
SELECT *, TIMESTAMP '2025-03-31', 0
FROM (
    VALUES
        ('pod-hello', 'Hello Podcast', 'podcast', 1800),
        ('vid-101', 'Intro Video', 'video', 600),
        ('news-weekly', 'Weekly Newsletter', 'newsletter', NULL)
) AS starters (slug, title, content_type, length_seconds)
ANTI JOIN stored_items USING (slug)
