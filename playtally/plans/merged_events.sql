-- The event table after each id's last captured change.
-- uses: stored_events, last_event_changes
SELECT *, 'kept' AS origin FROM stored_events ANTI JOIN last_event_changes USING (id)
UNION ALL
SELECT id, content_id, user_id, event_type, event_ts, duration_ms, device, raw_payload,
    CASE WHEN id IN (SELECT id FROM stored_events) THEN 'replaced' ELSE 'inserted' END
FROM last_event_changes WHERE op <> 'd'
