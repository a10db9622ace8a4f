-- Each play with the earliest finish of the same user and item within the next hour.
-- uses: first_deliveries
SELECT
    p.id AS play_id, p.user_id, p.content_id, p.event_ts AS play_ts,
    f.id AS finish_id, epoch_ms(f.event_ts) - epoch_ms(p.event_ts) AS wait_ms
FROM first_deliveries AS p
LEFT JOIN first_deliveries AS f
    ON f.event_type = 'finish' AND f.user_id = p.user_id AND f.content_id = p.content_id
    AND f.event_ts BETWEEN p.event_ts AND p.event_ts + INTERVAL 1 HOUR
WHERE p.event_type = 'play' AND p.user_id IS NOT NULL AND p.content_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY f.event_ts, f.id) = 1
