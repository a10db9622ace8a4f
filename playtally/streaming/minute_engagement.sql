-- Per minute and content type, the messages logged within 5 seconds of its end, and the rest.
-- uses: flat_events, stored_items
WITH timed AS (
    SELECT date_trunc('minute', event_ts) AS minute_start, content_type, duration_ms,
        log_ts < minute_start + INTERVAL 65 SECOND AS on_time
    FROM flat_events AS e LEFT JOIN stored_items AS c ON e.content_id = c.id
    WHERE event_ts IS NOT NULL
)
SELECT
    minute_start, content_type, count(*) FILTER (on_time) AS events, count(*) FILTER (NOT on_time) AS late_events,
    coalesce(sum(duration_ms) FILTER (on_time), 0) / 1000 AS engagement_seconds
FROM timed
GROUP BY ALL
