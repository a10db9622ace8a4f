-- One validity period per distinct state of each item.
-- uses: item_changes
WITH states AS (
    SELECT *, CASE WHEN op <> 'd' THEN (slug, title, content_type, length_seconds, publish_ts) END AS state
    FROM item_changes
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset)
)
SELECT
    id, slug, title, content_type, length_seconds, publish_ts,
    (count(state) OVER history)::INTEGER AS version_no, log_ts AS valid_from, lead(log_ts) OVER history AS valid_to
FROM effective
WINDOW history AS (PARTITION BY id ORDER BY log_ts, log_partition, log_offset)
QUALIFY op <> 'd'
