-- Per item, the most plays running at the start of any play.
-- uses: stored_events
WITH spans AS (
    SELECT id, content_id, event_ts AS start_ts, event_ts + to_milliseconds(duration_ms) AS end_ts
    FROM stored_events
    WHERE event_type = 'play' AND content_id IS NOT NULL AND duration_ms > 0
), levels AS (
    SELECT a.id, a.content_id, a.start_ts, count(*) AS running
    FROM spans AS a
    JOIN spans AS b ON a.content_id = b.content_id AND b.start_ts <= a.start_ts AND a.start_ts < b.end_ts
    GROUP BY ALL
)
SELECT content_id, count(*) AS plays, max(running) AS peak, first(start_ts ORDER BY running DESC, start_ts) AS peak_ts
FROM levels
GROUP BY content_id
