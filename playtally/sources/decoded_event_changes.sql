-- The captured event changes as typed rows.
-- uses: event_changes
SELECT * EXCLUDE (commit_ms, commit_lsn) FROM event_changes
