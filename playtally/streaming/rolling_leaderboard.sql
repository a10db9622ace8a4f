-- The top ten items of every ten-minute window that starts on a whole minute.
-- uses: accepted_records
WITH placed AS (
    SELECT content_id,
        date_trunc('minute', make_timestamp(ts_epoch * 1000000)) - to_minutes(unnest(range(10))) AS window_start
    FROM accepted_records
)
SELECT
    window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, content_id DESC))::INTEGER AS place,
    content_id, count(*) AS messages
FROM placed
GROUP BY window_start, content_id
QUALIFY place <= 10
