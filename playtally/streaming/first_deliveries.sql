-- The first message of each event id in the flat topic, among those with a time.
-- uses: flat_events
SELECT * FROM flat_events
WHERE id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset) = 1
