-- The flat event topic as typed rows.
-- uses: flat_events
SELECT * EXCLUDE (log_ts) FROM flat_events
