-- The messages of the mixed topic that are not accepted.
-- uses: mixed_messages
SELECT log_partition, log_offset, log_ts, reason, octet_length(msg_value)::INTEGER AS value_bytes
FROM mixed_messages
WHERE reason IS NOT NULL
