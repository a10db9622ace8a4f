-- Per day, the event ids in the table, in the flat topic or in both.
-- uses: stored_events, flat_events
WITH logged AS (
    SELECT id, min(event_ts) AS first_ts, count(*) AS messages FROM flat_events WHERE id IS NOT NULL GROUP BY id
)
SELECT
    coalesce(event_ts, first_ts)::DATE AS event_date,
    count(*) FILTER (event_ts IS NOT NULL AND messages IS NOT NULL) AS in_both,
    count(*) FILTER (messages IS NULL) AS only_in_table,
    count(*) FILTER (event_ts IS NULL) AS only_in_topic,
    coalesce(sum(messages - 1), 0)::BIGINT AS extra_messages
FROM stored_events FULL JOIN logged USING (id)
GROUP BY event_date
