-- One profile per user.
-- uses: typed_events
WITH counted AS (
    SELECT *,
        count(device) OVER (PARTITION BY user_id, device) AS on_device,
        count(content_type) OVER (PARTITION BY user_id, content_type) AS on_type
    FROM typed_events WHERE user_id IS NOT NULL
)
SELECT
    user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(DISTINCT event_ts::DATE) AS active_days,
    count(*) AS events, count(*) FILTER (event_type = 'finish') AS finishes, sum(played_ms)::BIGINT AS play_ms,
    first(device ORDER BY on_device DESC, device) AS top_device,
    first(content_type ORDER BY on_type DESC, content_type) AS top_content_type
FROM counted
GROUP BY user_id
