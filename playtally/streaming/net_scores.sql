-- Per item, totals over the events whose last change is no delete.
-- uses: last_event_changes
SELECT
    content_id, count(*) AS events, count(*) FILTER (event_type = 'finish') AS finishes,
    coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms, max(event_ts) AS newest_ts
FROM last_event_changes
WHERE op <> 'd' AND content_id IS NOT NULL
GROUP BY content_id
