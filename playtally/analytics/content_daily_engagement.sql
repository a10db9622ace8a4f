-- The enriched events summed up by day and item.
-- uses: enriched_events
SELECT
    event_ts::DATE AS event_date, content_id, content_type, count(*) AS events,
    count(*) FILTER (event_type = 'play') AS plays, count(*) FILTER (event_type = 'pause') AS pauses,
    count(*) FILTER (event_type = 'finish') AS finishes, count(*) FILTER (event_type = 'click') AS clicks,
    count(DISTINCT user_id) AS users,
    sum((engagement_seconds * 100)::BIGINT) / 100 AS total_seconds,
    sum((engagement_pct * 100)::BIGINT) / (count(engagement_pct) * 100) AS mean_pct
FROM enriched_events
GROUP BY ALL
