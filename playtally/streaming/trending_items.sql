-- The ten items of every ten-minute window that gained most on the window before.
-- uses: accepted_records
WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(ts_epoch * 1000000)) AS window_start,
        content_id, count(*) AS messages
    FROM accepted_records GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.messages, 0) AS previous_messages, this.messages - previous_messages AS gain
    FROM counts AS this
    LEFT JOIN counts AS earlier
        ON this.content_id = earlier.content_id AND this.window_start = earlier.window_start + INTERVAL 10 MINUTE
)
SELECT
    window_start, (row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, content_id DESC))::INTEGER AS place,
    content_id, messages, previous_messages, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
