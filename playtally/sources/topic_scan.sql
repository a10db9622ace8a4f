-- What each partition of the mixed topic delivers from two starts.
WITH starts AS (
    SELECT 'earliest' AS start_mode, log_partition, min(log_offset) AS first_offset
    FROM event_mixed_log GROUP BY ALL
    UNION ALL
    SELECT 'timestamp', log_partition, min(log_offset)
    FROM event_mixed_log WHERE log_ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00' GROUP BY ALL
)
SELECT
    start_mode, log_partition, first_offset, max(log_offset) + 1 AS next_offset, count(*) AS messages,
    count(*) - count(msg_value) AS tombstones, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM event_mixed_log JOIN starts USING (log_partition)
WHERE log_offset >= first_offset
GROUP BY ALL
