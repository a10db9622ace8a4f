-- Each item's number of accepted messages, and the time of the last one to arrive.
-- uses: accepted_records
SELECT content_id, count(*)::DOUBLE AS total, last(ts_epoch ORDER BY log_ts, log_partition, log_offset) AS last_ts
FROM accepted_records
GROUP BY content_id
