-- Each event's last enriched change, unless that is a delete.
-- uses: enriched_changes
SELECT * EXCLUDE (log_ts, log_partition, log_offset, op) FROM enriched_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
    AND op <> 'd'
