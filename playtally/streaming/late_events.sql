-- The flat events that are more than 5 seconds older than an earlier one of their partition.
-- uses: flat_events
SELECT
    log_partition, log_offset, id, event_ts,
    max(event_ts) OVER earlier - INTERVAL 5 SECOND AS watermark_ts,
    epoch_ms(watermark_ts) - epoch_ms(event_ts) AS late_ms
FROM flat_events
WHERE event_ts IS NOT NULL
WINDOW earlier AS (
    PARTITION BY log_partition ORDER BY log_ts, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY event_ts < watermark_ts
