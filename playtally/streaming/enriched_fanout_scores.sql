-- The scores over enriched inserts and updates, without repeats of an id within 1,200 seconds.
-- uses: event_changes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset) AS turn
    FROM event_changes WHERE op <> 'd' AND content_id <> ''
), turns (id, turn, kept_ts, is_kept) AS (
    SELECT id, turn, log_ts, true FROM numbered WHERE turn = 1
    UNION ALL
    SELECT n.id, n.turn,
        CASE WHEN n.log_ts >= kept_ts + INTERVAL 1200 SECOND THEN n.log_ts ELSE kept_ts END,
        n.log_ts >= kept_ts + INTERVAL 1200 SECOND
    FROM turns JOIN numbered AS n ON n.id = turns.id AND n.turn = turns.turn + 1
)
SELECT
    content_id, count(*)::DOUBLE AS total,
    floor(epoch(last(event_ts ORDER BY log_ts, log_partition, log_offset)))::BIGINT AS last_ts
FROM numbered JOIN turns USING (id, turn)
WHERE is_kept
GROUP BY content_id
