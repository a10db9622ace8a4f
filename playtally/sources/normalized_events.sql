-- The accepted messages of the mixed topic in one shape.
-- uses: accepted_records
SELECT * EXCLUDE (log_ts, event_time) FROM accepted_records
