-- All offered events with the next serial ids, and the load time where they have none.
-- uses: event_lines, stored_events
SELECT
    (SELECT coalesce(max(id), 0) FROM stored_events) + row_number() OVER (ORDER BY line_no) AS id,
    * EXCLUDE (line_no) REPLACE (coalesce(event_ts, TIMESTAMP '2025-04-02') AS event_ts)
FROM event_lines
