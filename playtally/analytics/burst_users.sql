-- The users with at least 20 events in the 60 seconds from one of their events.
-- uses: stored_events
WITH levels AS (
    SELECT a.id, a.user_id, a.event_ts, count(*) AS sent
    FROM stored_events AS a
    JOIN stored_events AS b
        ON a.user_id = b.user_id AND b.event_ts >= a.event_ts AND b.event_ts < a.event_ts + INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT user_id, max(sent) AS peak_events, first(event_ts ORDER BY sent DESC, event_ts) AS peak_start, count(*) AS events
FROM levels
GROUP BY user_id
HAVING peak_events >= 20
