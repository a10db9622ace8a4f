-- Per item, the users who clicked, then played, then finished.
WITH clicks AS (
    SELECT content_id, user_id, min(event_ts) AS click_ts
    FROM engagement_events
    WHERE event_type = 'click' AND content_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
), plays AS (
    SELECT content_id, user_id, min(event_ts) FILTER (event_type = 'play' AND event_ts >= click_ts) AS play_ts
    FROM clicks JOIN engagement_events USING (content_id, user_id)
    GROUP BY ALL
), finishes AS (
    SELECT content_id, user_id, play_ts,
        min(event_ts) FILTER (event_type = 'finish' AND event_ts >= play_ts) AS finish_ts
    FROM plays JOIN engagement_events USING (content_id, user_id)
    GROUP BY ALL
)
SELECT
    content_id, count(*) AS clicked, count(play_ts) AS played, count(finish_ts) AS finished,
    finished / clicked AS finish_rate
FROM finishes
GROUP BY content_id
