-- The exported catalogue against a replay of the changes before the export.
-- uses: stored_items, item_changes
WITH replica AS (
    SELECT * FROM item_changes
    WHERE log_ts < TIMESTAMP '2025-03-30'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
        AND op <> 'd'
), compared AS (
    SELECT id, s.id IS NULL AS no_source, r.id IS NULL AS no_replica,
        concat_ws(',',
            CASE WHEN s.slug IS DISTINCT FROM r.slug THEN 'slug' END,
            CASE WHEN s.title IS DISTINCT FROM r.title THEN 'title' END,
            CASE WHEN s.content_type IS DISTINCT FROM r.content_type THEN 'content_type' END,
            CASE WHEN s.length_seconds IS DISTINCT FROM r.length_seconds THEN 'length_seconds' END,
            CASE WHEN date_trunc('millisecond', s.publish_ts) IS DISTINCT FROM r.publish_ts THEN 'publish_ts' END
        ) AS unequal
    FROM stored_items AS s FULL JOIN replica AS r USING (id)
)
SELECT id,
    CASE
        WHEN no_replica THEN 'only_in_source' WHEN no_source THEN 'only_in_replica'
        WHEN unequal = '' THEN 'equal' ELSE 'different'
    END AS status,
    CASE WHEN status = 'different' THEN unequal END AS differing_columns
FROM compared
