-- What the changes after the export remove from and add to each day.
-- uses: stored_events, event_changes
WITH latest AS (
    SELECT * FROM event_changes
    WHERE log_ts >= TIMESTAMP '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
), steps AS (
    SELECT event_ts, true AS is_stored, id IN (SELECT id FROM latest) AS is_removed FROM stored_events
    UNION ALL
    SELECT event_ts, false, false FROM latest WHERE op <> 'd'
)
SELECT
    event_ts::DATE AS event_date,
    count(*) FILTER (is_stored) AS rows_before,
    count(*) FILTER (is_removed) AS removed,
    count(*) FILTER (NOT is_stored) AS added,
    rows_before - removed + added AS rows_after,
    removed + added > 0 AS rewritten
FROM steps
GROUP BY event_date
