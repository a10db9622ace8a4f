-- Every enriched insert and update.
-- uses: enriched_changes
SELECT * EXCLUDE (log_ts, log_partition, log_offset, op) FROM enriched_changes WHERE op <> 'd'
