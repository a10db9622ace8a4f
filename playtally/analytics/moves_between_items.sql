-- Neighbouring events of a user on different items, at most 30 minutes apart.
-- uses: stored_events
SELECT user_id, lag(content_id) OVER history AS from_id, content_id AS to_id
FROM stored_events
WHERE user_id IS NOT NULL AND content_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY event_ts, id)
QUALIFY from_id <> to_id AND event_ts - lag(event_ts) OVER history <= INTERVAL 30 MINUTE
