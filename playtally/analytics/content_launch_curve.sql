-- Events per type and day since their item's first publication.
-- uses: stored_events, item_changes
WITH launches AS (
    SELECT * FROM item_changes
    WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset) = 1
), by_age AS (
    SELECT content_type,
        CASE WHEN event_ts < publish_ts THEN -1
            ELSE (epoch_us(event_ts) - epoch_us(publish_ts)) // 86400000000 END::INTEGER AS age_days,
        count(*) AS events, count(DISTINCT content_id) AS active_items
    FROM stored_events AS e JOIN launches AS c ON e.content_id = c.id
    GROUP BY ALL
)
SELECT *, sum(events) OVER (same_type ORDER BY age_days) / sum(events) OVER same_type AS cumulative_share
FROM by_age
WINDOW same_type AS (PARTITION BY content_type)
