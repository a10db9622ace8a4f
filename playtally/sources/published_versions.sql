-- One version per item and time of taking effect; the later message wins a tie.
-- uses: item_upserts
SELECT * FROM item_upserts
WHERE version_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, version_ts ORDER BY log_ts DESC, log_partition DESC, log_offset DESC
) = 1
