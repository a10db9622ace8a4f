-- The accepted messages whose id was not kept less than 1,200 seconds earlier.
-- uses: accepted_records
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset) AS turn
    FROM accepted_records
), turns (id, turn, kept_ts, is_kept) AS (
    SELECT id, turn, log_ts, true FROM numbered WHERE turn = 1
    UNION ALL
    SELECT n.id, n.turn,
        CASE WHEN n.log_ts >= kept_ts + INTERVAL 1200 SECOND THEN n.log_ts ELSE kept_ts END,
        n.log_ts >= kept_ts + INTERVAL 1200 SECOND
    FROM turns JOIN numbered AS n ON n.id = turns.id AND n.turn = turns.turn + 1
)
SELECT log_partition, log_offset, log_ts, id, content_id
FROM numbered LEFT JOIN turns USING (id, turn)
WHERE id IS NULL OR is_kept
