-- Each item's last captured change.
-- uses: item_changes
SELECT * FROM item_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
