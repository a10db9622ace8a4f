-- The users whom an update to a null user_id names, with their events and the messages that mention them.
-- uses: event_changes, stored_events
WITH requests AS (
    SELECT id, log_ts FROM event_changes WHERE op = 'u' AND user_id IS NULL
), sightings AS (
    SELECT id, user_id FROM stored_events
    UNION
    SELECT id, unnest([user_id, decode(msg_value) ->> '$.before.user_id'])
    FROM event_changes JOIN event_cdc_log USING (log_partition, log_offset)
), named AS (
    SELECT lower(user_id) AS user_id, min(log_ts) AS requested_ts
    FROM requests JOIN sightings USING (id)
    WHERE regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    GROUP BY 1
)
SELECT
    user_id, requested_ts,
    (SELECT count(*) FROM stored_events AS stored WHERE lower(stored.user_id) = named.user_id) AS events_cleared,
    (
        SELECT count(*) FROM event_mixed_log
        WHERE contains(lower(regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g')), named.user_id)
    ) AS messages_removed
FROM named
