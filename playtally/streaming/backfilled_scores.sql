-- Per item, the exported events and the topic's events that the export lacks.
-- uses: stored_events, flat_events
WITH fresh AS (
    SELECT content_id FROM flat_events ANTI JOIN stored_events USING (id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset) = 1
)
SELECT
    content_id, count(*) FILTER (is_exported) AS backfilled, count(*) FILTER (NOT is_exported) AS streamed,
    count(*)::DOUBLE AS total
FROM (SELECT content_id, true AS is_exported FROM stored_events UNION ALL SELECT content_id, false FROM fresh)
WHERE content_id <> ''
GROUP BY content_id
