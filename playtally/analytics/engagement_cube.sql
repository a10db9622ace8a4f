-- Totals for every subset of date, content type and device.
-- uses: typed_events
SELECT
    grouping(event_date, content_type, device)::INTEGER AS rolled_up, event_date, content_type, device,
    count(*) AS events, count(DISTINCT user_id) AS users,
    count(*) FILTER (event_type = 'finish') AS finishes, sum(played_ms)::BIGINT AS play_ms
FROM (SELECT *, event_ts::DATE AS event_date FROM typed_events)
GROUP BY CUBE (event_date, content_type, device)
HAVING count(*) > 0
