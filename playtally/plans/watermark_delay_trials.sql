-- The flat events that each candidate watermark delay would call late.
-- uses: flat_events
WITH marked AS (
    SELECT event_ts, max(event_ts) OVER earlier AS newest, max(least(event_ts, log_ts)) OVER earlier AS newest_capped
    FROM flat_events
    WHERE event_ts IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY log_partition ORDER BY log_ts, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    delay_seconds,
    (SELECT count(*) FROM marked) AS events,
    (SELECT count(*) FROM marked WHERE event_ts < newest - to_seconds(delay_seconds)) AS late_events,
    (SELECT count(*) FROM marked WHERE event_ts < newest_capped - to_seconds(delay_seconds)) AS late_if_capped
FROM unnest([1, 5, 30, 60, 300, 1200, 3600, 21600, 86400, 604800]) AS candidates(delay_seconds)
