-- Per item, the scoreboard's figures beside the true ones.
-- uses: accepted_records
SELECT
    content_id, count(*) AS messages,
    count(DISTINCT id) + count(*) FILTER (id IS NULL) AS distinct_events,
    messages - distinct_events AS overcount,
    last(ts_epoch ORDER BY log_ts, log_partition, log_offset) AS last_ts,
    max(ts_epoch) AS newest_ts,
    newest_ts - last_ts AS behind_seconds
FROM accepted_records
GROUP BY content_id
