-- Control totals of the event table by day.
-- uses: stored_events
SELECT
    event_ts::DATE AS event_date, count(*) AS events, min(id) AS min_id, max(id) AS max_id,
    sum(duration_ms)::BIGINT AS duration_ms, coalesce(sum(strlen(raw_payload)), 0)::BIGINT AS payload_bytes
FROM stored_events
GROUP BY event_date
