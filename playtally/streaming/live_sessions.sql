-- Each user's first deliveries, cut at gaps of more than 30 minutes.
-- uses: first_deliveries
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, id) > INTERVAL 30 MINUTE AS is_cut
    FROM first_deliveries WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_cut) OVER (PARTITION BY user_id ORDER BY event_ts, id) AS cuts FROM marked
)
SELECT
    user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
    sum(CASE WHEN event_type = 'play' AND duration_ms > 0 THEN duration_ms ELSE 0 END)::BIGINT AS play_ms
FROM numbered
GROUP BY user_id, cuts
