-- The last message of each raw key, and all messages without a key.
SELECT
    log_partition, log_offset, make_timestamp(epoch_us(log_ts)) AS log_ts, msg_value IS NULL AS is_tombstone,
    CASE WHEN msg_key IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY msg_key) - 1 END AS superseded
FROM event_cdc_log
QUALIFY msg_key IS NULL
    OR row_number() OVER (PARTITION BY msg_key ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
