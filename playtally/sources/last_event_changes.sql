-- Each event's last captured change.
-- uses: event_changes
SELECT * FROM event_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
