-- The events that equal one with a smaller id in all other columns.
SELECT id, min(id) OVER same AS kept_id, count(*) OVER same AS copies
FROM engagement_events
WINDOW same AS (PARTITION BY content_id, user_id, event_type, event_ts, duration_ms, device, raw_payload)
QUALIFY id <> kept_id
