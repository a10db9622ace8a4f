-- Each user's events, cut at gaps of more than 30 minutes.
-- uses: typed_events
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, id) > INTERVAL 30 MINUTE AS is_cut
    FROM typed_events WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_cut) OVER (PARTITION BY user_id ORDER BY event_ts, id) AS cuts FROM marked
)
SELECT
    user_id, (cuts + 1)::INTEGER AS session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS events, count(DISTINCT content_id) AS distinct_items,
    first(content_id ORDER BY event_ts, id) AS entry_content_id, first(device ORDER BY event_ts, id) AS entry_device,
    sum(played_ms)::BIGINT AS play_ms
FROM numbered
GROUP BY user_id, cuts
